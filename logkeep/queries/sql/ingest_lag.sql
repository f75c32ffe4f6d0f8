SELECT source, newest_segment, border, coalesce(newest_segment > border, false) AS is_behind,
    sum((segment_time > border)::INT)::BIGINT AS pending_segments,
    sum((segment_time > border)::INT * octet_length(content))::BIGINT AS pending_bytes
FROM segments GROUP BY ALL
