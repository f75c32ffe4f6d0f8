WITH alerts AS (
    SELECT source, alerted_at AS alert_time, 'freshness' AS kind, 'PROBLEM' AS level, 200 AS status,
        greatest(max_restarts, 0)::BIGINT * greatest(wait_s, 0) // 60 AS nominal_minutes,
        date_diff('second', started_at, alerted_at) AS observed_seconds,
        'No new events for ' || observed_seconds // 60 || ' min.' AS sentence
    FROM pauses JOIN settings USING (source)
    UNION ALL
    SELECT source, ended_at, 'freshness', 'OK', 200, NULL, NULL, 'New events are arriving again.'
    FROM pauses WHERE alerted_at IS NOT NULL
    UNION ALL
    SELECT source, started_at, 'availability', 'PROBLEM', first_status, NULL, NULL,
        coalesce('The log table answers with status ' || first_status || '.', 'The log table does not answer.')
    FROM outages
    UNION ALL
    SELECT source, ended_at, 'availability', 'OK', 200, NULL, NULL, 'The log table answers again.' FROM outages
)
SELECT * EXCLUDE (sentence), source || chr(10) || level || '. ' || sentence AS message
FROM alerts WHERE alert_time IS NOT NULL
