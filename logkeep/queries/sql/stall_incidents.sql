SELECT * EXCLUDE (last_probe), date_diff('second', started_at, coalesce(ended_at, last_probe)) AS duration_seconds
FROM pauses WHERE restarts > 0 OR alerted_at IS NOT NULL
