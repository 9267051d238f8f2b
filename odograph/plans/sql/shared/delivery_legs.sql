SELECT *, lag(latitude) OVER track AS prev_latitude, lag(longitude) OVER track AS prev_longitude,
    first(latitude) OVER track AS first_latitude, first(longitude) OVER track AS first_longitude,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER track)) / 1e6 AS gap_seconds
FROM timed_points
WHERE vehicle_id IS NOT NULL AND delivery_id IS NOT NULL
WINDOW track AS (PARTITION BY vehicle_id, delivery_id ORDER BY event_time, event_id)
