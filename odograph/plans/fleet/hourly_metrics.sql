SELECT hour(event_time)::INT AS hour_of_day, count(*) AS events, round(avg(speed), 2) AS avg_speed,
    count(*) FILTER (delay_flag) AS delays
FROM usable
GROUP BY ALL
ORDER BY hour_of_day NULLS FIRST
