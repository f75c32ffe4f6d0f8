SELECT source, strftime(event_time, '%Y%m')::INT AS event_month, count(*) AS rows_before,
    count(DISTINCT history) AS rows_after, min(event_time) AS first_event, max(event_time) AS last_event
FROM history GROUP BY ALL
