SELECT kafka_partition, kafka_offset, vehicle_id, driver_name, status, latitude, longitude, speed
FROM feed_buffer
WHERE speed IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
