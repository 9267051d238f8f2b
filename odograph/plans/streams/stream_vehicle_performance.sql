SELECT vehicle_id, driver_name, count(*) AS total_updates, count(kafka_offset) AS stream_updates,
    count(*) FILTER (delay_flag) AS delayed_updates, avg(speed) AS avg_speed,
    min(speed) AS min_speed, max(speed) AS max_speed, avg(eta_minutes) AS avg_eta
FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM live)
GROUP BY vehicle_id, driver_name
