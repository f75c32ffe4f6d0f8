SELECT source, user_ad, count(DISTINCT user_name) AS accounts, list_sort(list(DISTINCT user_name)) AS user_names,
    count(DISTINCT id) AS logins, max(event_time) AS last_seen
FROM personal_logins GROUP BY source, user_ad HAVING accounts > 1
