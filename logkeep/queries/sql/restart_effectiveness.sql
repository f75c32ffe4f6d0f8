WITH restarted AS (
    SELECT d.restarts AS attempt_no, d.restarts < p.restarts OR alerted_at IS NOT NULL AS has_failed, ended_at
    FROM decisions d JOIN pauses p USING (source, started_at) WHERE label = 'RESTART'
)
SELECT attempt_no, count(*) AS attempts, count(ended_at) FILTER (NOT has_failed) AS cured,
    count(*) FILTER (has_failed) AS failed, attempts - cured - failed AS undecided,
    cured / nullif(cured + failed, 0) AS cure_rate
FROM restarted GROUP BY attempt_no
