WITH scored AS (
    SELECT report.status, report.delay_flag,
        (epoch_us(confirmation.event_time) - epoch_us(report.event_time)) / 6e7 AS actual,
        report.eta_minutes - actual AS miss
    FROM (SELECT * FROM timed WHERE speed > 0 AND status IS DISTINCT FROM 'delivered') AS report
    ASOF JOIN (SELECT * FROM timed WHERE status = 'delivered') AS confirmation
        ON report.delivery_id = confirmation.delivery_id
        AND report.event_time < confirmation.event_time
)
SELECT status, delay_flag, count(*) AS events, avg(actual) AS avg_actual_minutes,
    avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
    list_sort(list(abs(miss)))[ceil(0.5 * count(*))::BIGINT] AS median_abs_error
FROM scored
WHERE actual <= 24 * 60
GROUP BY status, delay_flag
