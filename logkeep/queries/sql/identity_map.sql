SELECT source, user_name, data AS user_ad, count(DISTINCT id) AS logins, min(event_time) AS first_seen,
    max(event_time) AS last_seen, bool_or(event_time::DATE IN (DATE '2024-01-14', DATE '2024-01-15')) AS recent
FROM logins GROUP BY ALL
