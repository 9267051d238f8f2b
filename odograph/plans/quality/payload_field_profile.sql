WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS all_objects
    FROM (
        SELECT 'gps_updates' AS source, doc FROM topic_json
        UNION ALL SELECT 'dashboard_stream', doc FROM feed_json
    )
    WHERE doc IS NOT NULL
),
entries AS (
    SELECT source, all_objects, unnest(json_keys(doc)) AS field_name,
        unnest(json_type(doc, '$.*')) AS kind
    FROM objects
)
SELECT source AS feed, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS messages, count(*) / any_value(all_objects) AS share,
    field_name IN (
        'vehicle_id', 'delivery_id', 'driver_name', 'latitude', 'longitude', 'speed', 'status',
        'timestamp'
    ) OR (source = 'dashboard_stream' AND field_name IN ('delay_flag', 'eta_minutes', 'data_type'))
        AS declared
FROM entries
GROUP BY 1, 2, 3
