SELECT vehicle_id, delivery_id, driver_name, latitude, longitude, speed, status, "timestamp",
    speed < 15 AS delay_flag, round(25 / nullif(speed, 0) * 60, 2) AS eta_minutes,
    count(*) AS copies, bool_or(vehicle_tracking.delay_flag <> (speed < 15)) AS flag_corrected
FROM vehicle_tracking
WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(speed) AND speed >= 0
GROUP BY vehicle_id, delivery_id, driver_name, latitude, longitude, speed, status, "timestamp"
