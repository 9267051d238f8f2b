SELECT delivery_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS events,
    count(*) FILTER (delay_flag) AS delayed_events, count(DISTINCT vehicle_id) AS vehicles,
    min(confirmed) AS delivered_time,
    (epoch_us(delivered_time) - epoch_us(first_time)) / 6e7 AS minutes_to_deliver,
    last(status ORDER BY event_time, event_id) FILTER (status IS NOT NULL) AS last_status,
    coalesce(bool_or(status <> 'delivered' AND event_time > confirmed), false) AS reopened
FROM (
    SELECT *,
        min(event_time) FILTER (status = 'delivered') OVER (PARTITION BY delivery_id) AS confirmed
    FROM timed WHERE delivery_id IS NOT NULL
)
GROUP BY delivery_id
