SELECT source, archive_name, file_name AS member_name, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM (
    SELECT source, archive_name, unnest([file_name, sidecar_name, shared_name]) AS file_name
    FROM segments WHERE segment_time < border AND NOT blocked
) JOIN segment_files USING (source, file_name)
