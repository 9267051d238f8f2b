WITH placed AS (
    SELECT *, floor(latitude * 100)::INT AS cell_row, floor(longitude * 100)::INT AS cell_col,
        hour(event_time)::INT AS hour_of_day
    FROM timed_points
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY cell_row, cell_col, hour_of_day, status) AS alike
    FROM placed
)
SELECT cell_row, cell_col, hour_of_day, count(*) AS events, count(DISTINCT vehicle_id) AS vehicles,
    avg(speed) AS avg_speed, avg(delay_flag::INT) AS delay_share,
    first(status ORDER BY alike DESC, status) FILTER (status IS NOT NULL) AS top_status
FROM counted
GROUP BY cell_row, cell_col, hour_of_day
