SELECT log.* FROM log JOIN settings USING (source) WHERE event_time::DATE = load_day
