WITH days AS (
    SELECT source, DATE '2023-12-17' + unnest(range(30))::INT AS event_day FROM (SELECT DISTINCT source FROM log)
),
counts AS (
    SELECT days.source, event_day, count(id) AS row_count
    FROM days LEFT JOIN log ON log.source = days.source AND event_time::DATE = event_day GROUP BY ALL
)
SELECT *, median(row_count::DOUBLE) OVER fortnight AS usual, mad(row_count::DOUBLE) OVER fortnight AS spread,
    CASE
        WHEN row_count - usual > 5 * spread AND row_count - usual > 50 THEN 'high'
        WHEN usual >= 10 AND usual > 10 * row_count THEN 'low'
    END AS direction
FROM counts
WINDOW fortnight AS (PARTITION BY source ORDER BY event_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY direction IS NOT NULL AND event_day >= DATE '2023-12-31'
