SELECT term, source, id, event_time, user_name, metadata, data_presentation, identities
FROM (SELECT *, unnest(['договор', 'счет', 'срочно']) AS term FROM history_changes)
WHERE contains(replace(lower(data_presentation), 'ё', 'е'), term)
