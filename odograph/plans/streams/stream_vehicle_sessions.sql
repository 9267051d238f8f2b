WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time)
        + INTERVAL 10 MINUTE AS follows_gap
    FROM live_timed WHERE vehicle_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY vehicle_id ORDER BY event_time)
        AS session_no
    FROM marked
)
SELECT vehicle_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS events, count(*) FILTER (delay_flag) AS delayed_events, max(speed) AS max_speed
FROM numbered
GROUP BY vehicle_id, session_no
