SELECT source, user_name, event_time::DATE AS event_day, max(burst) AS peak_changes,
    first(event_time ORDER BY burst DESC, event_time) AS peak_time, count(*) AS day_changes
FROM (
    SELECT *, count(*) OVER recent AS burst FROM history_changes
    WINDOW recent AS (PARTITION BY source, user_name ORDER BY event_time RANGE INTERVAL 599 SECONDS PRECEDING)
)
GROUP BY source, user_name, event_day HAVING max(burst) >= 30
