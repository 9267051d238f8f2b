SELECT kafka_time, kafka_partition, kafka_offset,
    doc ->> '$.vehicle_id' AS vehicle_id,
    doc ->> '$.delivery_id' AS delivery_id,
    doc ->> '$.driver_name' AS driver_name,
    CASE WHEN isfinite(try_cast(doc ->> '$.latitude' AS DOUBLE))
        THEN try_cast(doc ->> '$.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN isfinite(try_cast(doc ->> '$.longitude' AS DOUBLE))
        THEN try_cast(doc ->> '$.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN isfinite(try_cast(doc ->> '$.speed' AS DOUBLE))
        THEN try_cast(doc ->> '$.speed' AS DOUBLE) END AS speed,
    doc ->> '$.status' AS status,
    CASE WHEN regexp_full_match("timestamp",
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN make_timestamp(epoch_us(try_cast(
            "timestamp" || if(regexp_matches("timestamp", '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
            AS TIMESTAMPTZ)))
    END AS event_time,
    CASE WHEN json_type(doc, '$.delay_flag') = 'BOOLEAN'
        THEN (doc ->> '$.delay_flag') = 'true' END AS delay_flag,
    CASE WHEN isfinite(try_cast(doc ->> '$.eta_minutes' AS DOUBLE))
        THEN try_cast(doc ->> '$.eta_minutes' AS DOUBLE) END AS eta_minutes,
    doc ->> '$.data_type' AS data_type
FROM (SELECT *, doc ->> '$.timestamp' AS "timestamp" FROM feed_json WHERE doc IS NOT NULL)
