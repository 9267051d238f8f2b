SELECT * EXCLUDE (kafka_time, event_time) FROM decoded
