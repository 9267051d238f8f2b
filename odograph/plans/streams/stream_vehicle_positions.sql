SELECT vehicle_id, event_time, delivery_id, driver_name, latitude, longitude, speed, status,
    delay_flag, eta_minutes
FROM live_plausible
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY event_time DESC, kafka_time DESC, kafka_partition DESC, kafka_offset DESC
) = 1
