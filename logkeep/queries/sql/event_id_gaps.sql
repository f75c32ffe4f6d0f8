SELECT source, id + 1 AS first_missing, lead(id) OVER by_id - 1 AS last_missing,
    lead(id) OVER by_id - id - 1 AS missing, max(event_time) AS time_before,
    lead(min(event_time)) OVER by_id AS time_after
FROM log GROUP BY source, id WINDOW by_id AS (PARTITION BY source ORDER BY id) QUALIFY missing > 0
