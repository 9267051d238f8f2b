SELECT vehicle_id, trip_no, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) AS events, avg(speed) AS avg_speed, max(speed) AS max_speed,
    coalesce(sum(leg_km) FILTER (
        gap_seconds > 0 AND gap_seconds <= 1800 AND leg_km / gap_seconds * 3600 <= 200
    ), 0) AS distance_km
FROM (
    SELECT *, count(*) FILTER (gap_seconds IS NULL OR gap_seconds > 1800)
        OVER (PARTITION BY vehicle_id ORDER BY event_time, event_id) AS trip_no
    FROM legs
)
GROUP BY vehicle_id, trip_no
