SELECT source, metadata, data_presentation, count(*) AS changes, min(event_time) AS first_time,
    max(event_time) AS last_time, last(id ORDER BY event_time, id) AS last_id,
    last(user_name ORDER BY event_time, id, user_name) AS last_user
FROM history_changes GROUP BY ALL
