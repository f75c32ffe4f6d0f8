SELECT source, probe_time::DATE AS probe_day, count(*) AS probe_count,
    sum(least(span, 120) * up::INT)::BIGINT AS up_seconds,
    sum(least(span, 120) * (NOT up)::INT)::BIGINT AS down_seconds,
    sum(greatest(span - 120, 0))::BIGINT AS blind_seconds,
    up_seconds / nullif(up_seconds + down_seconds, 0) AS availability
FROM (
    SELECT *, coalesce(date_diff('second', probe_time, lead(probe_time) OVER in_order), 0) AS span
    FROM polls WINDOW in_order AS (PARTITION BY source ORDER BY probe_time)
)
GROUP BY source, probe_day
