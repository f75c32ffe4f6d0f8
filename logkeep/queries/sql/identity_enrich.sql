SELECT * EXCLUDE (event_month) FROM attributed
