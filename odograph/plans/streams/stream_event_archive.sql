SELECT kafka_offset * 100000 + kafka_partition AS event_id, vehicle_id, delivery_id, driver_name,
    latitude, longitude, speed, status, "timestamp"
FROM decoded JOIN topic_json USING (kafka_partition, kafka_offset)
WHERE doc IS NOT NULL
