SELECT (row_number() OVER (ORDER BY vehicle_id))::INT AS row_no, vehicle_id,
    round(avg(speed), 2) AS avg_speed, round(max(speed), 2) AS max_speed,
    round(min(speed), 2) AS min_speed, count(*) FILTER (delay_flag) AS delays
FROM feed_buffer
WHERE speed IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY vehicle_id
ORDER BY vehicle_id
LIMIT 10
