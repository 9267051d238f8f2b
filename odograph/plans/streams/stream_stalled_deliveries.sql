SELECT delivery_id, kafka_time AS silent_since, vehicle_id, status, latitude, longitude
FROM live
WHERE delivery_id IS NOT NULL
WINDOW delivery AS (PARTITION BY delivery_id ORDER BY kafka_time, kafka_partition, kafka_offset)
QUALIFY count(*) FILTER (status = 'delivered') OVER delivery = 0
    AND coalesce(lead(kafka_time) OVER delivery, max(kafka_time) OVER ())
        > kafka_time + INTERVAL 30 MINUTE
