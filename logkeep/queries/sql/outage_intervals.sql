SELECT source, started_at, ended_at, date_diff('second', started_at, known_until) AS duration_seconds, failed_probes,
    first_status
FROM outages
