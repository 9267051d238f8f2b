WITH stops AS (
    SELECT *, floor(latitude * 20)::INT AS zone_row, floor(longitude * 20)::INT AS zone_col
    FROM timed_points
),
origins AS (
    SELECT * FROM stops
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY event_time, event_id) = 1
),
destinations AS (
    SELECT * FROM stops WHERE status = 'delivered'
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY event_time, event_id) = 1
),
journeys AS (
    SELECT o.zone_row AS origin_row, o.zone_col AS origin_col, d.zone_row AS destination_row,
        d.zone_col AS destination_col,
        (epoch_us(d.event_time) - epoch_us(o.event_time)) / 6e7 AS duration
    FROM origins AS o JOIN destinations AS d USING (delivery_id)
)
SELECT origin_row, origin_col, destination_row, destination_col, count(*) AS deliveries,
    list_sort(list(duration))[ceil(0.5 * count(*))::BIGINT] AS median_minutes,
    list_sort(list(duration))[ceil(0.9 * count(*))::BIGINT] AS p90_minutes
FROM journeys
GROUP BY origin_row, origin_col, destination_row, destination_col
