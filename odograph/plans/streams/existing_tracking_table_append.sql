SELECT vehicle_id, delivery_id, driver_name, latitude, longitude, speed, status, "timestamp",
    delay_flag, eta_minutes
FROM live
UNION ALL
SELECT * FROM vehicle_tracking
