WITH firsts AS (
    SELECT * FROM timed
    WHERE delivery_id IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id, status ORDER BY event_time, event_id) = 1
),
paths AS (
    SELECT string_agg(status, '>' ORDER BY event_time, event_id) AS path,
        bool_or(status = 'delivered') AS is_completed
    FROM firsts GROUP BY delivery_id
)
SELECT path, count(*) AS deliveries, count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (is_completed) AS completed
FROM paths
GROUP BY path
