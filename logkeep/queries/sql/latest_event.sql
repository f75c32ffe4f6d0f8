SELECT source, TIMESTAMP '2024-01-16 03:00:00' AS probe_time, 200 AS status, max(event_time) AS latest_event_time,
    max(file_name) AS max_file_name
FROM log GROUP BY source
