SELECT * FROM live WHERE event_time IS NOT NULL
