SELECT source, probe_time, CASE WHEN up THEN 'OK' ELSE 'PROBLEM' END AS level, status
FROM polls QUALIFY up <> lag(up, 1, true) OVER (PARTITION BY source ORDER BY probe_time)
