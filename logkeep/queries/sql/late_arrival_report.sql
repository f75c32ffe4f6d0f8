SELECT source, event_time::DATE AS event_day, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
    count(*) FILTER (is_late AND event = 'Данные.Изменение' AND data_presentation <> '') AS late_changes,
    max(date_diff('second', event_time, ingested_at)) AS max_delay_seconds, max(ingested_at) AS settled_at
FROM (SELECT *, ingested_at::DATE > event_time::DATE AS is_late FROM log) GROUP BY ALL
