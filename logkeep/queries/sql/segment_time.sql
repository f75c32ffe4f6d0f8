SELECT source, id, event_time, file_name, coalesce(d.segment_time, TIMESTAMP '3999-12-31') AS segment_time,
    d.segment_time IS NOT NULL AS is_valid
FROM log LEFT JOIN dated_names d USING (file_name)
