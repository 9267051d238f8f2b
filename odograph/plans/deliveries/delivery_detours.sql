WITH measured AS (
    SELECT *,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(latitude - prev_latitude) / 2), 2)
            + cos(radians(prev_latitude)) * cos(radians(latitude))
                * pow(sin(radians(longitude - prev_longitude) / 2), 2))) AS leg_km,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(latitude - first_latitude) / 2), 2)
            + cos(radians(first_latitude)) * cos(radians(latitude))
                * pow(sin(radians(longitude - first_longitude) / 2), 2))) AS km_from_start,
        leg_km > 0.1 AND leg_km > 200 * gap_seconds / 3600 AS is_jump
    FROM delivery_legs
)
SELECT vehicle_id, delivery_id, count(*) AS events, count(*) FILTER (is_jump) AS jumps,
    coalesce(sum(leg_km) FILTER (NOT is_jump), 0) AS driven_km,
    last(km_from_start ORDER BY event_time, event_id) AS direct_km,
    if(jumps = 0 AND direct_km > 0.1, driven_km / direct_km, NULL) AS detour_factor
FROM measured
GROUP BY vehicle_id, delivery_id
HAVING bool_or(status = 'delivered')
