SELECT * FROM live WHERE event_time <= kafka_time + INTERVAL 5 MINUTE
