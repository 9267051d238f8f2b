SELECT notice.kafka_partition, notice.kafka_offset, notice.delivery_id,
    notice.event_time AS arriving_time, min(confirmation.event_time) AS delivered_time,
    (epoch_us(delivered_time) - epoch_us(notice.event_time)) / 1e6 AS wait_seconds
FROM (SELECT * FROM live_timed WHERE status = 'arriving' AND delivery_id IS NOT NULL) AS notice
LEFT JOIN (SELECT * FROM live_timed WHERE status = 'delivered') AS confirmation
    ON notice.delivery_id = confirmation.delivery_id
    AND confirmation.event_time BETWEEN notice.event_time AND notice.event_time + INTERVAL 15 MINUTE
GROUP BY 1, 2, 3, 4
