SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS delivery_count
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM timed)
GROUP BY window_start
