SELECT date_trunc('hour', kafka_time) AS arrival_hour, count(*) AS messages,
    count(*) FILTER (behind < 0) AS early_messages, count(*) FILTER (behind > 600) AS late_messages,
    list_sort(list(behind))[ceil(0.5 * count(*))::BIGINT] AS median_lag_seconds,
    list_sort(list(behind))[ceil(0.95 * count(*))::BIGINT] AS p95_lag_seconds,
    max(behind) AS max_lag_seconds
FROM (
    SELECT kafka_time, (epoch_us(kafka_time) - epoch_us(event_time)) / 1e6 AS behind
    FROM decoded WHERE event_time IS NOT NULL
)
GROUP BY 1
