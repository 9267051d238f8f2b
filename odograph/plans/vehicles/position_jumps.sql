SELECT event_id, prev_event_id, vehicle_id, leg_km AS distance_km, gap_seconds,
    leg_km / nullif(gap_seconds, 0) * 3600 AS implied_kmh
FROM legs
WHERE leg_km > 0.1 AND leg_km > 200 * gap_seconds / 3600
