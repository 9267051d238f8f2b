SELECT date_trunc('minute', event_time) AS event_minute, avg(speed) AS avg_speed,
    count(vehicle_id) AS event_count
FROM feed
WHERE speed IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
