WITH fixes AS (SELECT DISTINCT vehicle_id, event_time, latitude, longitude FROM timed_points),
pairs AS (
    SELECT a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
        least(a.event_time, b.event_time) AS earlier, greatest(a.event_time, b.event_time) AS later,
        1000 * 2 * 6371 * asin(sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS metres
    FROM fixes AS a JOIN fixes AS b
        ON b.event_time BETWEEN a.event_time - INTERVAL 30 SECOND
            AND a.event_time + INTERVAL 30 SECOND
    WHERE least(a.vehicle_id, b.vehicle_id) <> b.vehicle_id
)
SELECT vehicle_a, vehicle_b, count(*) AS meetings, min(earlier) AS first_time,
    max(later) AS last_time, min(metres) AS min_distance_m
FROM pairs
WHERE metres <= 50
GROUP BY ALL
