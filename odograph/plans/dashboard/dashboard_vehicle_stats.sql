WITH shown AS (SELECT * FROM feed WHERE speed IS NOT NULL AND vehicle_id IS NOT NULL),
speeds AS (
    SELECT vehicle_id, round(avg(speed), 2) AS avg_speed, round(max(speed), 2) AS max_speed,
        round(min(speed), 2) AS min_speed
    FROM shown GROUP BY vehicle_id
),
delayed AS (SELECT vehicle_id, count(*) AS events FROM shown WHERE delay_flag GROUP BY vehicle_id)
SELECT speeds.*, coalesce(delayed.events, 0) AS delays
FROM speeds LEFT JOIN delayed USING (vehicle_id)
ORDER BY vehicle_id
