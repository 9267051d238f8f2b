WITH shown AS (SELECT * FROM feed WHERE speed IS NOT NULL),
commonest AS (
    SELECT status, count(*) AS events FROM shown WHERE status IS NOT NULL
    GROUP BY status ORDER BY events DESC, status LIMIT 1
)
SELECT count(*) AS total_events,
    coalesce(round(avg(speed), 2), 0) AS avg_speed, count(DISTINCT vehicle_id) AS active_vehicles,
    count(*) FILTER (delay_flag) AS delay_count,
    coalesce(round(100 * delay_count / nullif(total_events, 0), 1), 0) AS delay_pct,
    coalesce((SELECT status FROM commonest), 'N/A') AS top_status,
    coalesce((SELECT events FROM commonest), 0) AS top_status_count
FROM shown
