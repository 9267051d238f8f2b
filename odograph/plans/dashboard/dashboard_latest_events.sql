SELECT (row_number() OVER (ORDER BY kafka_time, kafka_partition, kafka_offset))::INT AS row_no,
    * EXCLUDE (kafka_time) REPLACE (round(speed, 2) AS speed, round(eta_minutes, 2) AS eta_minutes)
FROM (
    SELECT * FROM feed_buffer WHERE speed IS NOT NULL
    ORDER BY kafka_time DESC, kafka_partition DESC, kafka_offset DESC LIMIT 20
)
