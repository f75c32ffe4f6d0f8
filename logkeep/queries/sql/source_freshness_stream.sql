SELECT source, count(*) AS row_count, max(event_time) AS latest_event_time, max_file_name, border
FROM log JOIN borders USING (source) GROUP BY ALL
