WITH kinds AS (
    SELECT *, CASE WHEN speed > 80 THEN 'speeding' WHEN speed < 10 THEN 'slow' END AS kind
    FROM timed WHERE vehicle_id IS NOT NULL
),
marked AS (
    SELECT *, kind = lag(kind) OVER track
        AND event_time <= lag(event_time) OVER track + INTERVAL 5 MINUTE AS continues
    FROM kinds
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY vehicle_id ORDER BY event_time, event_id) AS episode_no
    FROM marked
)
SELECT first(event_id ORDER BY event_time, event_id) AS first_event_id, vehicle_id, kind,
    min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events,
    avg(speed) AS avg_speed, max(speed) AS max_speed
FROM numbered
WHERE kind IS NOT NULL
GROUP BY vehicle_id, episode_no, kind
