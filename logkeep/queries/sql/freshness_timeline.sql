WITH ticks AS (
    SELECT source,
        unnest(generate_series(TIMESTAMP '2023-12-17', TIMESTAMP '2024-01-16 03:00:00', INTERVAL 1 HOUR)) AS tick
    FROM (SELECT DISTINCT source FROM log)
),
arrivals AS (
    SELECT DISTINCT source, ingested_at, max(event_time) OVER so_far AS latest_event_time, count(*) OVER so_far AS total
    FROM log WINDOW so_far AS (PARTITION BY source ORDER BY ingested_at)
)
SELECT t.source, tick, latest_event_time, date_diff('second', latest_event_time, tick) AS age_seconds,
    total - lag(total, 1, 0) OVER (PARTITION BY t.source ORDER BY tick) AS new_rows
FROM ticks t ASOF JOIN arrivals a ON a.source = t.source AND tick >= ingested_at
QUALIFY tick >= TIMESTAMP '2023-12-17 01:00:00'
