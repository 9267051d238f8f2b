SELECT count(*) AS total_events, avg(speed) AS average_speed, min(speed) AS min_speed,
    max(speed) AS max_speed, stddev_samp(speed) AS speed_stddev,
    avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude,
    count(DISTINCT status) AS unique_statuses, count(DISTINCT vehicle_id) AS unique_vehicles,
    count(DISTINCT delivery_id) AS unique_deliveries, count(DISTINCT driver_name) AS unique_drivers,
    avg(eta_minutes) AS avg_eta_minutes, min(eta_minutes) AS min_eta_minutes,
    max(eta_minutes) AS max_eta_minutes
FROM usable
