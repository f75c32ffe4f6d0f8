SELECT source, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count,
    count(*) FILTER (event = 'Данные.Изменение' AND data_presentation <> '') AS changes,
    count(*) FILTER (severity = 'error') AS errors
FROM log GROUP BY ALL
