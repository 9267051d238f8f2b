SELECT prev_status, status, count(*) AS transition_count
FROM (
    SELECT status, lag(status) OVER delivery AS prev_status
    FROM usable
    WINDOW delivery AS (PARTITION BY delivery_id ORDER BY "timestamp" NULLS FIRST, event_id)
)
WHERE prev_status IS NOT NULL
GROUP BY ALL
ORDER BY transition_count DESC
