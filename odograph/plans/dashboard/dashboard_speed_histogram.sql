WITH speeds AS (
    SELECT speed, min(speed) OVER () AS low, (max(speed) OVER () - low) / 20 AS width,
        avg(speed) OVER () AS mean_speed
    FROM feed WHERE speed IS NOT NULL
),
binned AS (
    SELECT *, if(width = 0, 0, least(floor((speed - low) / width), 19))::INT AS bin FROM speeds
)
SELECT bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
    count(*) AS events, any_value(mean_speed) AS mean_speed
FROM binned
GROUP BY bin, low, width
