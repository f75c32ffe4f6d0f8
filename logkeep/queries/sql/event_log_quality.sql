WITH per_source AS (
    SELECT source, sum(versions)::BIGINT AS event_count, count(*) FILTER (versions > 1) AS reused_ids
    FROM (SELECT source, id, count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM log) GROUP BY ALL)
    GROUP BY source
)
SELECT source, count(*) AS row_count, count(*) - event_count AS repeated_rows, reused_ids,
    count(*) FILTER (segment_time IS NULL) AS bad_file_names,
    count(*) FILTER (event_time < segment_time) AS before_segment,
    count(*) FILTER (event_time > ingested_at) AS future_rows,
    count(*) FILTER (event = '') AS blank_events,
    count(*) FILTER (event = 'Данные.Изменение' AND data_presentation = '') AS untitled_changes
FROM log JOIN per_source USING (source) LEFT JOIN dated_names USING (file_name)
GROUP BY source, event_count, reused_ids
