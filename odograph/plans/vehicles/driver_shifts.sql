WITH waits AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER reports) AS wait
    FROM timed WHERE driver_name <> ''
    WINDOW reports AS (PARTITION BY driver_name ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (wait > 360 * 6e7) OVER reports AS shift_no,
        count(*) FILTER (wait > 15 * 6e7) OVER reports AS stint_no
    FROM waits
    WINDOW reports AS (PARTITION BY driver_name ORDER BY event_time)
),
stints AS (
    SELECT driver_name, shift_no, min(event_time) AS starts, max(event_time) AS ends,
        count(*) AS reports, (epoch_us(ends) - epoch_us(starts)) / 6e7 AS duration
    FROM numbered GROUP BY driver_name, shift_no, stint_no
)
SELECT driver_name, min(starts) AS start_time, max(ends) AS end_time,
    sum(reports)::BIGINT AS events, count(*) - 1 AS breaks, sum(duration) AS working_minutes,
    max(duration) AS longest_stint_minutes, max(duration) > 270 AS missed_break
FROM stints
GROUP BY driver_name, shift_no
