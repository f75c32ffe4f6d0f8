SELECT source, file_name, archive_name,
    [member FOR member IN [file_name, sidecar_name, shared_name] IF member IS NOT NULL] AS members, blocked,
    CASE WHEN blocked THEN 0 ELSE octet_length(content) + coalesce(octet_length(sidecar_content), 0) END AS freed_bytes
FROM segments WHERE segment_time < border
