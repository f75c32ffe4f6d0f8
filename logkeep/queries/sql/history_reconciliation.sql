WITH pairs AS (
    SELECT source, event_time::DATE AS event_day, logged, loaded
    FROM (SELECT DISTINCT source, id, event_time, true AS logged FROM changes)
    FULL JOIN (SELECT DISTINCT source, id, event_time, true AS loaded FROM history) USING (source, id, event_time)
)
SELECT source, event_day, count(logged) AS log_changes, count(loaded) AS history_changes,
    count(logged) FILTER (loaded IS NULL) AS missing, count(loaded) FILTER (logged IS NULL) AS extra,
    CASE WHEN missing = 0 THEN 'complete' WHEN count(loaded) = 0 THEN 'missed' ELSE 'partial' END AS verdict
FROM (SELECT DISTINCT source, event_time::DATE AS event_day FROM log WHERE event_time < DATE '2024-01-16')
LEFT JOIN pairs USING (source, event_day)
GROUP BY source, event_day
