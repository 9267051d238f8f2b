WITH dropoffs AS (
    SELECT * FROM timed_points
    WHERE status = 'delivered' AND delivery_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY event_time, event_id) = 1
),
customers AS (
    SELECT * FROM sites
    WHERE kind = 'customer' AND isfinite(radius_m) AND radius_m > 0
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
),
distances AS (
    SELECT delivery_id, event_id, vehicle_id, site_id, radius_m,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(c.latitude - d.latitude) / 2), 2)
            + cos(radians(d.latitude)) * cos(radians(c.latitude))
                * pow(sin(radians(c.longitude - d.longitude) / 2), 2))) AS distance_m
    FROM dropoffs d LEFT JOIN customers c ON true
)
SELECT delivery_id, event_id, vehicle_id,
    first(site_id ORDER BY distance_m, site_id) AS site_id,
    min(distance_m) AS distance_m,
    count(*) FILTER (distance_m <= radius_m) = 0 AS off_site
FROM distances
GROUP BY delivery_id, event_id, vehicle_id
