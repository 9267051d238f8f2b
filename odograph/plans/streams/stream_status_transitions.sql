WITH accepted AS (
    SELECT * FROM live_plausible WHERE delivery_id IS NOT NULL
    QUALIFY event_time = max(event_time)
        OVER (PARTITION BY delivery_id ORDER BY kafka_time, kafka_partition, kafka_offset)
),
steps AS (
    SELECT status, lag(status)
        OVER (PARTITION BY delivery_id ORDER BY kafka_time, kafka_partition, kafka_offset)
        AS prev_status
    FROM accepted
)
SELECT prev_status, status, count(*) AS transition_count
FROM steps
WHERE prev_status IS NOT NULL
GROUP BY ALL
