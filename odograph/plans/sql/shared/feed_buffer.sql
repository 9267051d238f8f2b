SELECT * FROM feed ORDER BY kafka_time DESC, kafka_partition DESC, kafka_offset DESC LIMIT 1000
