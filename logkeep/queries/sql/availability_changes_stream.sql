SELECT source, probe_time, CASE WHEN up THEN 'OK' ELSE 'PROBLEM' END AS level, status,
    CASE WHEN up THEN date_diff('second', lag(probe_time) OVER in_order, probe_time) END AS down_seconds
FROM (SELECT * FROM polls QUALIFY up <> lag(up, 1, true) OVER (PARTITION BY source ORDER BY probe_time))
WINDOW in_order AS (PARTITION BY source ORDER BY probe_time)
