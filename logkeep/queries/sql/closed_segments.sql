SELECT source, file_name, segment_time, border FROM segments WHERE segment_time < border
