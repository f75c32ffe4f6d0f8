SELECT source, file_name, coalesce(d.segment_time, TIMESTAMP '3999-12-31') AS segment_time,
    d.segment_time IS NOT NULL AS is_valid, count(*) AS row_count, min(event_time) AS first_event,
    max(event_time) AS last_event, max(ingested_at) AS last_ingested
FROM log LEFT JOIN dated_names d USING (file_name) GROUP BY ALL
