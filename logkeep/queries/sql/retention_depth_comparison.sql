SELECT source, depth_days, cutoff, count(*) FILTER (file_name < cutoff) AS rows_deleted,
    count(*) FILTER (file_name >= cutoff) AS rows_kept,
    coalesce(sum(strlen(data || data_presentation || remark)) FILTER (file_name < cutoff), 0)::BIGINT AS freed_bytes
FROM (
    SELECT source, depth_days, strftime(border::DATE - depth_days, '%Y%m%d') || '230000.lgp' AS cutoff
    FROM (SELECT *, unnest([1, 7, 14, 20, 30]) AS depth_days FROM borders WHERE border IS NOT NULL)
) JOIN log USING (source)
GROUP BY source, depth_days, cutoff
