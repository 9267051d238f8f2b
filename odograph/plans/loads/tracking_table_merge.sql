WITH incoming AS (
    SELECT vehicle_id, delivery_id, driver_name, latitude, longitude, speed, status, "timestamp",
        delay_flag, eta_minutes
    FROM live
    WHERE vehicle_id IS NOT NULL AND delivery_id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, delivery_id, "timestamp"
        ORDER BY kafka_time DESC, kafka_partition DESC, kafka_offset DESC
    ) = 1
)
SELECT *, 'inserted' AS action
FROM incoming ANTI JOIN vehicle_tracking USING (vehicle_id, delivery_id, "timestamp")
UNION ALL
SELECT *, 'updated'
FROM incoming SEMI JOIN vehicle_tracking USING (vehicle_id, delivery_id, "timestamp")
UNION ALL
SELECT *, 'kept'
FROM vehicle_tracking ANTI JOIN incoming USING (vehicle_id, delivery_id, "timestamp")
