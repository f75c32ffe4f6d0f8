SELECT source,
    CASE
        WHEN last_probe IS NULL OR last_probe < TIMESTAMP '2024-01-16 02:55:00' THEN 'unwatched'
        WHEN NOT is_up THEN 'down'
        WHEN source IN (SELECT source FROM stalled) THEN 'stalled'
        WHEN source IN (SELECT source FROM segments WHERE segment_time > border) THEN 'behind'
        ELSE 'ok'
    END AS health,
    last_probe, latest_event_time, last_history_day
FROM settings
LEFT JOIN (SELECT source, max(probe_time) AS last_probe, arg_max(up, probe_time) AS is_up FROM polls GROUP BY ALL)
    USING (source)
LEFT JOIN (SELECT source, max(event_time) AS latest_event_time FROM log GROUP BY ALL) USING (source)
LEFT JOIN (SELECT source, max(event_time)::DATE AS last_history_day FROM history GROUP BY ALL) USING (source)
