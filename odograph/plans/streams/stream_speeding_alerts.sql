WITH reports AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start
    FROM live_timed
    WHERE vehicle_id IS NOT NULL AND speed > 80
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle_id, event_time, speed, latitude, longitude
        ORDER BY kafka_time, kafka_partition, kafka_offset)
),
first_three AS (
    SELECT * FROM reports
    QUALIFY 3 >= row_number() OVER (
        PARTITION BY vehicle_id, window_start ORDER BY kafka_time, kafka_partition, kafka_offset)
)
SELECT vehicle_id, window_start, max(kafka_time) AS raised_at, max(speed) AS max_speed,
    last(latitude ORDER BY speed, latitude, longitude) AS latitude,
    last(longitude ORDER BY speed, latitude, longitude) AS longitude
FROM first_three
GROUP BY vehicle_id, window_start
HAVING count(*) = 3
