SELECT vehicle_id, count(*) AS events, count(*) FILTER (outcome = 'position') AS bad_coordinates,
    count(*) FILTER (outcome = 'no speed') AS missing_speed,
    count(*) FILTER (outcome = 'negative') AS negative_speed,
    count(*) FILTER (outcome = 'fine') AS kept, kept / count(*) AS kept_share
FROM (
    SELECT vehicle_id,
        CASE
            WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE THEN 'position'
            WHEN isfinite(speed) IS NOT TRUE THEN 'no speed'
            WHEN speed < 0 THEN 'negative'
            ELSE 'fine'
        END AS outcome
    FROM gps_events
)
GROUP BY vehicle_id
