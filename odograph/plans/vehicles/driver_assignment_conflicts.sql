WITH assignments AS (
    SELECT driver_name, event_time::DATE AS event_date, vehicle_id, min(event_time) AS starts,
        max(event_time) AS ends
    FROM timed WHERE driver_name <> '' AND vehicle_id <> '' GROUP BY ALL
)
SELECT driver_name, event_date, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
    greatest(a.starts, b.starts) AS overlap_start, least(a.ends, b.ends) AS overlap_end
FROM assignments AS a JOIN assignments AS b USING (driver_name, event_date)
WHERE a.vehicle_id < b.vehicle_id AND a.starts <= b.ends AND b.starts <= a.ends
