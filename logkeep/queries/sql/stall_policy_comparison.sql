WITH RECURSIVE expiries (source, started_at, wait_s, expiry_no, probe_no, probe_time) AS (
    SELECT source, started_at, unnest([60, 120, 300]), 0, probe_no, probe_time FROM answers WHERE probe_no = 1
    UNION ALL
    SELECT e.source, e.started_at, e.wait_s, e.expiry_no + 1, min(later.probe_no), min(later.probe_time)
    FROM expiries e
    JOIN answers opening ON opening.source = e.source AND opening.started_at = e.started_at
        AND opening.probe_no = e.probe_no + 1
    JOIN answers later ON later.source = e.source AND later.started_at = e.started_at
        AND later.probe_time >= opening.probe_time + to_seconds(e.wait_s)
    WHERE e.expiry_no <= 8
    GROUP BY e.source, e.started_at, e.wait_s, e.expiry_no
)
SELECT source, wait_s, max_restarts, count(*) FILTER (expiry_no BETWEEN 1 AND max_restarts) AS restarts,
    count(*) FILTER (expiry_no = max_restarts + 1) AS alerts,
    coalesce(sum(probe_count - probe_no) FILTER (expiry_no = max_restarts + 1), 0)::BIGINT AS escalations,
    min(probe_time) FILTER (expiry_no = max_restarts + 1) AS first_alert
FROM (SELECT *, unnest([2, 5, 8]) AS max_restarts FROM expiries)
JOIN (SELECT source, started_at, count(*) AS probe_count FROM answers GROUP BY ALL) USING (source, started_at)
GROUP BY source, wait_s, max_restarts
