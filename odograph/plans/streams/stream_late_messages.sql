SELECT kafka_partition, kafka_offset, vehicle_id, event_time,
    max(event_time) OVER (
        PARTITION BY vehicle_id ORDER BY kafka_time, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_time,
    (epoch_us(newest_time) - epoch_us(event_time)) / 1e6 AS seconds_behind
FROM live_plausible
WHERE vehicle_id IS NOT NULL
QUALIFY seconds_behind > 600
