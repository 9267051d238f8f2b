SELECT event_id, vehicle_id, delivery_id, driver_name, latitude, longitude, speed, status,
    "timestamp", count(*) OVER report AS copies,
    count(DISTINCT (delivery_id, driver_name, latitude, longitude, speed, status)) OVER report > 1
        AS conflicting
FROM gps_events
WINDOW report AS (
    PARTITION BY vehicle_id, "timestamp", if(vehicle_id IS NULL OR "timestamp" IS NULL, event_id, 0)
)
QUALIFY event_id = min(event_id) OVER report
