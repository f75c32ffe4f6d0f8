SELECT source, file_name,
    CASE
        WHEN file_name = '1Cv8.lgf' THEN 'shared'
        WHEN ends_with(file_name, '.lgp') THEN 'segment'
        WHEN ends_with(file_name, '.lgx') THEN 'sidecar'
        ELSE 'other'
    END AS kind,
    octet_length(content) AS size_bytes, coalesce(d.segment_time, TIMESTAMP '3999-12-31') AS segment_time,
    d.segment_time IS NOT NULL AS is_valid
FROM segment_files LEFT JOIN dated_names d USING (file_name)
