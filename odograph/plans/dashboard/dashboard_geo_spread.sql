SELECT count(*) AS positions, round(avg(latitude), 4) AS lat_center,
    round(avg(longitude), 4) AS lon_center, round(max(latitude) - min(latitude), 4) AS lat_span,
    round(max(longitude) - min(longitude), 4) AS lon_span
FROM feed
WHERE speed IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
