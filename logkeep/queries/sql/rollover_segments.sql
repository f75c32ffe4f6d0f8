SELECT source, file_name, segment_time, segment_time >= border AS unconfirmed
FROM segments WHERE newest_segment > border AND segment_time < newest_segment
