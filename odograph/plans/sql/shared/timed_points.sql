SELECT * FROM points WHERE event_time IS NOT NULL
