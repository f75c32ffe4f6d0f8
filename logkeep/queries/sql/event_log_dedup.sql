SELECT * EXCLUDE (ingested_at), min(ingested_at) AS ingested_at, count(*) AS copies FROM log GROUP BY ALL
