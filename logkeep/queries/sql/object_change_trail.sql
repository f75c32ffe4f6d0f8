SELECT source, metadata, data_presentation, row_number() OVER trail AS change_no, id, event_time, user_name, identities,
    lag(user_name) OVER trail AS previous_user,
    date_diff('second', lag(event_time) OVER trail, event_time) AS seconds_since_previous
FROM history_changes
WINDOW trail AS (PARTITION BY source, metadata, data_presentation ORDER BY event_time, id, user_name)
