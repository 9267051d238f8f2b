SELECT kafka_time::DATE AS batch_day, count(*) AS total_events, avg(speed) AS average_speed,
    count(DISTINCT vehicle_id) AS unique_vehicles, count(DISTINCT [status]) AS status_groups,
    count(DISTINCT [vehicle_id, driver_name]) AS vehicle_groups,
    count(*) FILTER (delay_flag) AS delayed_events, count(*) FILTER (speed > 80) AS speeding_events,
    round(avg(latitude), 4) AS center_latitude, count(DISTINCT [hour(event_time)]) AS hour_groups,
    count(prev_status) AS transitions
FROM (
    SELECT *, lag(status) OVER (
        PARTITION BY kafka_time::DATE, delivery_id
        ORDER BY "timestamp" NULLS FIRST, kafka_time, kafka_partition, kafka_offset
    ) AS prev_status
    FROM live
)
GROUP BY 1
