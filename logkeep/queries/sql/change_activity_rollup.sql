SELECT
    CASE grouping(source, event_month, metadata)
        WHEN 0 THEN 'kind' WHEN 1 THEN 'month' WHEN 3 THEN 'source' ELSE 'all'
    END AS grain,
    source, event_month, metadata, count(*) AS changes, count(DISTINCT (source, user_name)) AS users,
    count(DISTINCT (source, metadata, data_presentation)) AS objects
FROM history_changes GROUP BY ROLLUP (source, event_month, metadata) HAVING count(*) > 0
