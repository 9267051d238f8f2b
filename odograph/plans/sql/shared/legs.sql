WITH paired AS (
    SELECT *, lag(event_id) OVER track AS prev_event_id, lag(latitude) OVER track AS prev_latitude,
        lag(longitude) OVER track AS prev_longitude,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER track)) / 1e6 AS gap_seconds
    FROM timed_points
    WHERE vehicle_id IS NOT NULL
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time, event_id)
)
SELECT *,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(latitude - prev_latitude) / 2), 2)
        + cos(radians(prev_latitude)) * cos(radians(latitude))
            * pow(sin(radians(longitude - prev_longitude) / 2), 2))) AS leg_km
FROM paired
