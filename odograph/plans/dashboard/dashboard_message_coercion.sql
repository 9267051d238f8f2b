SELECT * EXCLUDE (kafka_time) FROM feed
