SELECT * FROM unloaded WHERE event_time < DATE '2024-01-16'
