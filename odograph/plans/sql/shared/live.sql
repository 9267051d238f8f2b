SELECT *, speed < 15 AS delay_flag, round(25 / nullif(speed, 0) * 60, 2) AS eta_minutes
FROM decoded
WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(speed) AND speed >= 0
