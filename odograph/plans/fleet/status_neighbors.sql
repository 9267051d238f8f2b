SELECT event_id, delivery_id, vehicle_id, "timestamp", status,
    lag(status) OVER delivery AS prev_status, lead(status) OVER delivery AS next_status
FROM usable
WINDOW delivery AS (PARTITION BY delivery_id ORDER BY "timestamp" NULLS FIRST, event_id)
