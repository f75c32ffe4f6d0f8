WITH first_cycles AS (
    SELECT s.source, min(m.probe_time) AS probe_time, s.file_name
    FROM segments s JOIN border_moves m ON m.source = s.source AND s.segment_time < m.border
    WHERE NOT blocked GROUP BY s.source, s.file_name
)
SELECT source, probe_time, border, count(file_name) AS archived,
    CASE WHEN depth_days > 0 THEN (probe_time + to_seconds(offset_s))::DATE - 1 END AS load_day,
    CASE WHEN depth_days > 0 THEN strftime(border::DATE - depth_days, '%Y%m%d') || '230000.lgp' END AS cutoff
FROM border_moves JOIN settings USING (source) LEFT JOIN first_cycles USING (source, probe_time)
WHERE border IS NOT NULL GROUP BY source, probe_time, border, depth_days, offset_s
