SELECT
    CASE grouping(event_date, day_of_week, hour_of_day)
        WHEN 2 THEN 'date_hour' WHEN 3 THEN 'date' WHEN 4 THEN 'weekday_hour' ELSE 'total'
    END AS grain,
    event_date, day_of_week, hour_of_day, count(*) AS events,
    count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT delivery_id) AS deliveries,
    avg(speed) AS avg_speed, count(*) FILTER (delay_flag) AS delays
FROM (
    SELECT *, event_time::DATE AS event_date, (dayofweek(event_time) + 1)::INT AS day_of_week,
        hour(event_time)::INT AS hour_of_day
    FROM timed
)
GROUP BY GROUPING SETS ((event_date, hour_of_day), (event_date), (day_of_week, hour_of_day), ())
HAVING count(*) > 0
