SELECT source, file_name, segment_time, archive_name, segment_time >= border AS unconfirmed,
    CASE WHEN blocked THEN 'blocked' ELSE 'archived' END AS outcome
FROM segments JOIN stalled USING (source) WHERE newest_segment > border AND segment_time < newest_segment
