SELECT event_time::DATE AS event_date, count(*) AS events, count(DISTINCT vehicle_id) AS vehicles,
    count(*) FILTER (delay_flag) AS delayed_events, avg(eta_minutes) AS avg_eta_minutes
FROM usable
GROUP BY 1
