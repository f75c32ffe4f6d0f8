SELECT * FROM log
