SELECT source, TIMESTAMP '2024-01-16 03:00:00' AS probe_time, max(event_time) AS latest_event_time,
    date_diff('second', max(event_time), TIMESTAMP '2024-01-16 03:00:00') AS age_seconds, load_day,
    count(*) FILTER (event_time::DATE = load_day) > 0 AS has_load_day
FROM (SELECT source, event_time FROM log UNION ALL SELECT source, NULL FROM source_settings)
JOIN settings USING (source) GROUP BY source, load_day
