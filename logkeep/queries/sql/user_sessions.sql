SELECT source, session_id, first(user_name ORDER BY event_time, id, user_name) AS user_name,
    coalesce(first(data ORDER BY event_time, id, data) FILTER (event = 'Сеанс.Аутентификация' AND data <> ''), '')
        AS user_ad,
    min(event_time) AS started_at, max(event_time) AS ended_at, count(DISTINCT id) AS event_count,
    count(DISTINCT id) FILTER (event = 'Данные.Изменение' AND data_presentation <> '') AS changes,
    bool_or(event = 'Сеанс.Закрытие') AS closed
FROM log WHERE session_id <> 0 GROUP BY source, session_id
