SELECT id, event_time, user_name, computer, application, connection_id, event, metadata, data_presentation,
    session_id, source
FROM changes c JOIN settings USING (source)
WHERE event_day = load_day
    AND NOT EXISTS (FROM history h WHERE h.source = c.source AND h.event_time::DATE = c.event_day)
