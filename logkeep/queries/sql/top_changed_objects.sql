SELECT source, event_month, (row_number() OVER ranking)::INT AS place,
    metadata, data_presentation, count(*) AS changes, count(DISTINCT user_name) AS users, max(event_time) AS last_change
FROM history_changes GROUP BY source, event_month, metadata, data_presentation
WINDOW ranking AS (PARTITION BY source, event_month ORDER BY count(*) DESC, metadata, data_presentation)
QUALIFY place <= 10
