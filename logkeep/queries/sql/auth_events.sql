SELECT source, id, event_time, user_name, data AS user_ad
FROM logins JOIN settings USING (source) WHERE event_time::DATE IN (load_day, load_day - 1)
