SELECT DISTINCT source, load_day AS event_day FROM log JOIN settings USING (source) WHERE event_time::DATE = load_day
