WITH fixes AS (
    SELECT vehicle_id, event_time, latitude, longitude, speed, status
    FROM timed_points WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY event_id) = 1
),
stretches AS (
    SELECT *, lead(struct_pack(event_time, latitude, longitude, speed))
        OVER (PARTITION BY vehicle_id ORDER BY event_time) AS upcoming
    FROM fixes
),
candidates AS (
    SELECT *, date_trunc('minute', event_time) + to_minutes(unnest([1, 2, 3, 4, 5])) AS sample_time
    FROM stretches WHERE upcoming.event_time <= event_time + INTERVAL 5 MINUTE
),
inner_minutes AS (
    SELECT *, (epoch_us(sample_time) - epoch_us(event_time))
        / (epoch_us(upcoming.event_time) - epoch_us(event_time)) AS progress
    FROM candidates WHERE sample_time < upcoming.event_time
)
SELECT vehicle_id, event_time AS sample_time, latitude, longitude, speed, status, true AS observed
FROM fixes WHERE event_time = date_trunc('minute', event_time)
UNION ALL
SELECT vehicle_id, sample_time, latitude + (upcoming.latitude - latitude) * progress,
    longitude + (upcoming.longitude - longitude) * progress,
    speed + (upcoming.speed - speed) * progress, status, false
FROM inner_minutes
