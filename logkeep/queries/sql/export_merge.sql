SELECT a.* EXCLUDE (line_id),
    if(EXISTS (FROM log l WHERE l.source = a.source AND l.id = a.id), 'replaced', 'inserted') AS origin
FROM accepted_lines a
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY ingested_at DESC, line_id DESC) = 1
UNION ALL
SELECT log.*, 'kept' FROM log ANTI JOIN accepted_lines USING (source, id)
