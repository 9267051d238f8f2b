SELECT vehicle_id, event_time::DATE AS event_date, count(*) AS events,
    coalesce(sum(gap_seconds) FILTER (is_moving), 0) / 60 AS moving_minutes,
    coalesce(sum(gap_seconds) FILTER (NOT is_moving), 0) / 60 AS standing_minutes,
    moving_minutes / nullif(moving_minutes + standing_minutes, 0) AS moving_share,
    coalesce(sum(leg_km) FILTER (is_moving), 0) AS distance_km
FROM (
    SELECT *,
        CASE WHEN gap_seconds > 0 AND gap_seconds <= 300
                AND (leg_km <= 0.1 OR leg_km <= 200 * gap_seconds / 3600)
            THEN leg_km * 3600 / gap_seconds >= 3
        END AS is_moving
    FROM legs
)
GROUP BY 1, 2
