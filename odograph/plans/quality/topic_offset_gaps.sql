SELECT source AS feed, kafka_partition, lag(kafka_offset) OVER log + 1 AS first_missing,
    kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_messages,
    make_timestamp(epoch_us(lag(kafka_time) OVER log)) AS time_before,
    make_timestamp(epoch_us(kafka_time)) AS time_after
FROM (
    SELECT 'gps_updates' AS source, * FROM gps_updates
    UNION ALL SELECT 'dashboard_stream', * FROM dashboard_stream
)
WINDOW log AS (PARTITION BY source, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_messages > 0
