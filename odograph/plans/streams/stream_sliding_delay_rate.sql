SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, status, count(*) AS events,
    count(*) FILTER (delay_flag) AS delayed_events, avg(delay_flag::INT) AS delay_share,
    avg(speed) AS avg_speed
FROM (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM live_timed
)
GROUP BY window_start, status
