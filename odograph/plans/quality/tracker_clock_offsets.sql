SELECT vehicle_id, kafka_time::DATE AS arrival_date, count(*) AS messages,
    count(*) FILTER (ahead > 300) AS postdated_messages,
    count(*) FILTER (ahead < -300) AS stale_messages,
    list_sort(list(ahead))[ceil(0.5 * count(*))::BIGINT] AS median_offset_seconds,
    CASE
        WHEN median_offset_seconds > 300 THEN 'ahead'
        WHEN median_offset_seconds < -300 THEN 'behind'
        ELSE 'right'
    END AS clock
FROM (
    SELECT vehicle_id, kafka_time, (epoch_us(event_time) - epoch_us(kafka_time)) / 1e6 AS ahead
    FROM decoded WHERE event_time IS NOT NULL AND vehicle_id IS NOT NULL
)
GROUP BY 1, 2
