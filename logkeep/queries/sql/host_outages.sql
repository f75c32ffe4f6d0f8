WITH spans AS (
    SELECT db_host, source, started_at, known_until, coalesce(started_at > max(known_until) OVER earlier, true) AS opens
    FROM outages JOIN source_settings USING (source) WHERE db_host <> ''
    WINDOW earlier AS (
        PARTITION BY db_host ORDER BY started_at, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT db_host, min(started_at) AS started_at, max(known_until) AS ended_at, count(*) AS outages,
    count(DISTINCT source) AS sources
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY db_host ORDER BY started_at, source) AS incident FROM spans)
GROUP BY db_host, incident
