SELECT event_id, vehicle_id, cell_row, cell_col, speed, avg(speed) OVER cell AS cell_avg_speed,
    (speed - cell_avg_speed) / stddev_samp(speed) OVER cell AS z_score
FROM (
    SELECT *, floor(latitude * 100)::INT AS cell_row, floor(longitude * 100)::INT AS cell_col
    FROM points
)
WINDOW cell AS (PARTITION BY cell_row, cell_col)
QUALIFY min(speed) OVER cell < max(speed) OVER cell AND abs(z_score) > 3
