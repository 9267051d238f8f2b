SELECT status, count(*) AS events, count(*) FILTER (delay_flag) AS delayed_events,
    avg(speed) AS avg_speed, avg(eta_minutes) AS avg_eta, avg(latitude) AS avg_latitude,
    avg(longitude) AS avg_longitude
FROM live
GROUP BY status
