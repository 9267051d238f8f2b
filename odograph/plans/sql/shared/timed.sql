SELECT * FROM usable WHERE event_time IS NOT NULL
