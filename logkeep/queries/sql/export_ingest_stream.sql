SELECT accepted_lines.* FROM accepted_lines ANTI JOIN log USING (source, id)
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY ingested_at, line_id) = 1
