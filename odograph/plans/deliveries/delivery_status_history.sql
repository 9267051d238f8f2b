WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER delivery AS opens
    FROM timed
    WHERE delivery_id IS NOT NULL AND status IS NOT NULL
    WINDOW delivery AS (PARTITION BY delivery_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY delivery_id ORDER BY event_time, event_id)
        AS period_no
    FROM marked
),
periods AS (
    SELECT delivery_id, period_no, status, min(event_time) AS valid_from, count(*) AS events
    FROM numbered GROUP BY ALL
)
SELECT delivery_id, period_no, status, valid_from,
    lead(valid_from) OVER (PARTITION BY delivery_id ORDER BY period_no) AS valid_to,
    (epoch_us(valid_to) - epoch_us(valid_from)) / 1e6 AS dwell_seconds, events
FROM periods
