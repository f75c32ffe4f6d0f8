SELECT DISTINCT a.*
FROM attributed a
SEMI JOIN history d ON d.source = a.source AND d.event_time::DATE = a.event_time::DATE
ANTI JOIN history h ON h.source = a.source AND h.id = a.id AND h.event_time = a.event_time
