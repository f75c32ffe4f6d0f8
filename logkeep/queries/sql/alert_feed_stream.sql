SELECT source, 'freshness' AS kind, alerted_at AS opened_at, ended_at AS resolved_at
FROM pauses WHERE alerted_at IS NOT NULL
UNION ALL
SELECT source, 'availability', started_at, ended_at FROM outages
