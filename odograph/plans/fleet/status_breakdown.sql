SELECT status, count(*) AS count, round(avg(speed), 2) AS avg_speed,
    round(avg(eta_minutes), 2) AS avg_eta, round(avg(latitude), 4) AS avg_latitude,
    round(avg(longitude), 4) AS avg_longitude
FROM usable
GROUP BY status
ORDER BY count DESC
