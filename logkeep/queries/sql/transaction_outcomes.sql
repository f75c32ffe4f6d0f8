SELECT source, transaction_id,
    CASE
        WHEN bool_or(event = 'Транзакция.Откат') THEN 'rolled_back'
        WHEN bool_or(event = 'Транзакция.Фиксация') THEN 'committed'
        ELSE 'unfinished'
    END AS outcome,
    min(event_time) AS started_at, date_diff('second', min(event_time), max(event_time)) AS duration_seconds,
    count(DISTINCT (id, event_time)) FILTER (is_change) AS changes,
    count(DISTINCT (id, event_time)) FILTER (is_change AND loaded) AS changes_in_history
FROM (SELECT *, event = 'Данные.Изменение' AND data_presentation <> '' AS is_change FROM log)
LEFT JOIN (SELECT DISTINCT source, id, event_time, true AS loaded FROM history) USING (source, id, event_time)
WHERE transaction_id IS NOT NULL GROUP BY source, transaction_id
