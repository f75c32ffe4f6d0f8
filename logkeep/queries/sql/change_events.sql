SELECT id, event_time, user_name, computer, application, connection_id, event, metadata, data_presentation,
    session_id, source
FROM changes JOIN settings USING (source) WHERE event_day = load_day
