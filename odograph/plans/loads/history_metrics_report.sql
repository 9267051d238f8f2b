SELECT 'summary' AS section, NULL::VARCHAR AS group_a, NULL::VARCHAR AS group_b,
    count(*)::DOUBLE AS figure
FROM usable
UNION ALL SELECT 'spatial_metrics', NULL, NULL, round(avg(latitude), 4) FROM usable
UNION ALL SELECT 'safety_metrics', NULL, NULL, sum((speed > 80)::INT) FROM usable
UNION ALL SELECT 'status_breakdown', status, NULL, count(*) FROM usable GROUP BY 2
UNION ALL SELECT 'delay_metrics', delay_flag::VARCHAR, NULL, count(*) FROM usable GROUP BY 2
UNION ALL SELECT 'vehicle_performance', vehicle_id, driver_name, count(*) FROM usable GROUP BY 2, 3
UNION ALL
SELECT 'time_based_metrics', hour(event_time)::VARCHAR, NULL, count(*) FROM usable GROUP BY 2
UNION ALL
SELECT 'status_transitions', prev_status, status, count(*)
FROM (
    SELECT status, lag(status) OVER delivery AS prev_status
    FROM usable
    WINDOW delivery AS (PARTITION BY delivery_id ORDER BY "timestamp" NULLS FIRST, event_id)
)
WHERE prev_status IS NOT NULL
GROUP BY 2, 3
