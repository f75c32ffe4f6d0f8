WITH marked AS (
    SELECT *, data IS DISTINCT FROM lag(data) OVER in_order AS opens
    FROM (SELECT DISTINCT source, user_name, event_time, id, data FROM logins)
    WINDOW in_order AS (PARTITION BY source, user_name ORDER BY event_time, id, data)
)
SELECT source, user_name, period_no, data AS user_ad, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY source, user_name ORDER BY period_no) AS valid_to, count(*) AS logins
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source, user_name ORDER BY event_time, id, data) AS period_no
    FROM marked
)
GROUP BY source, user_name, period_no, data
