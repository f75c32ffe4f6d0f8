WITH latest AS (
    SELECT c.source, c.user_name, c.event_time, last(l.data ORDER BY l.event_time, l.id, l.data) AS user_ad,
        max(l.event_time) AS login_time
    FROM changes c
    JOIN logins l ON l.source = c.source AND l.user_name = c.user_name
        AND l.event_time BETWEEN c.event_day - 1 AND c.event_time
    GROUP BY ALL
)
SELECT source, id, event_time, user_name, metadata, data_presentation, coalesce(user_ad, '') AS user_ad, login_time
FROM changes LEFT JOIN latest USING (source, user_name, event_time)
