WITH spans AS (
    SELECT min(event_time) AS opens,
        coalesce(min(event_time) FILTER (status = 'delivered'), max(event_time)) AS closes
    FROM timed WHERE delivery_id IS NOT NULL GROUP BY delivery_id
),
changes AS (
    SELECT opens AS instant, 1 AS openings, 0 AS closings FROM spans
    UNION ALL SELECT closes, 0, 1 FROM spans
),
-- The level is also read at the start of each hour, to catch deliveries that are carried over.
levels AS (
    SELECT *, sum(openings - closings) OVER (ORDER BY instant) AS under_way
    FROM (SELECT * FROM changes UNION ALL SELECT date_trunc('hour', instant), 0, 0 FROM changes)
)
SELECT date_trunc('hour', instant) AS hour_start, sum(openings)::BIGINT AS opened,
    sum(closings)::BIGINT AS closed, max(under_way)::BIGINT AS peak_open,
    arg_max(under_way, instant)::BIGINT AS open_at_end
FROM levels
GROUP BY ALL
