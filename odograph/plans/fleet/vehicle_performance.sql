-- Means pass through their decimal text, so that a midpoint is rounded the way Spark rounds it.
SELECT vehicle_id, driver_name, count(*) AS total_updates,
    round(avg(speed)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_speed,
    round(max(speed), 2) AS max_speed, round(min(speed), 2) AS min_speed,
    count(*) FILTER (delay_flag) AS delayed_updates,
    count(*) FILTER (NOT delay_flag) AS on_time_updates,
    round(avg(eta_minutes)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_eta,
    round(avg(latitude)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS avg_latitude,
    round(avg(longitude)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS avg_longitude,
    round(100 * delayed_updates / total_updates, 2) AS delay_percentage
FROM usable
GROUP BY vehicle_id, driver_name
ORDER BY total_updates DESC
