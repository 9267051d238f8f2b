SELECT floor(prev_latitude * 100)::INT AS cell_row, floor(prev_longitude * 100)::INT AS cell_col,
    count(*) AS reports, count(*) FILTER (gap_seconds > 180) AS silences,
    count(DISTINCT vehicle_id) FILTER (gap_seconds > 180) AS silent_vehicles,
    silences / reports AS silence_share,
    avg(gap_seconds) FILTER (gap_seconds > 180) AS avg_silence_seconds
FROM delivery_legs
WHERE gap_seconds > 0 AND gap_seconds <= 7200
GROUP BY 1, 2
HAVING silences > 0
