SELECT source, event_day, count(*) AS changes, count(*) FILTER (n IS NULL) AS unattributed,
    count(*) FILTER (n = 1) AS unambiguous, count(*) FILTER (n > 1) AS ambiguous,
    sum(coalesce(n, 1))::BIGINT AS history_rows
FROM changes
LEFT JOIN (SELECT source, user_name, event_day, count(*) AS n FROM identities GROUP BY ALL)
    USING (source, user_name, event_day)
GROUP BY source, event_day
