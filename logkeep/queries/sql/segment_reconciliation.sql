WITH archived AS (
    SELECT source, left(substr(archive_name, length(source) + 2), -4) || '.lgp' AS file_name, true AS stored
    FROM backup_archives WHERE starts_with(archive_name, source || '_') AND ends_with(archive_name, '.zip')
)
SELECT source, file_name, coalesce(n, 0) AS log_rows, present IS NOT NULL AS on_disk, stored IS NOT NULL AS in_backup,
    CASE
        WHEN NOT on_disk AND NOT in_backup THEN 'lost'
        WHEN log_rows = 0 THEN 'not_in_log'
        WHEN on_disk AND in_backup THEN 'in_both'
        WHEN in_backup THEN 'archived'
        ELSE 'live'
    END AS verdict
FROM (SELECT source, file_name, count(*) AS n FROM log GROUP BY ALL)
FULL JOIN (SELECT source, file_name, true AS present FROM segment_files) USING (source, file_name)
FULL JOIN archived USING (source, file_name)
WHERE regexp_full_match(file_name, '[0-9]{12}[^.]*[.]lgp')
    AND strftime(try_strptime(left(file_name, 12), '%Y%m%d%H%M'), '%Y%m%d%H%M') = left(file_name, 12)
