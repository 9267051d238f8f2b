SELECT kafka_time, kafka_partition, kafka_offset,
    doc ->> '$.vehicle_id' AS vehicle_id,
    doc ->> '$.delivery_id' AS delivery_id,
    doc ->> '$.driver_name' AS driver_name,
    CASE WHEN json_type(doc, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (doc ->> '$.latitude') IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast(doc ->> '$.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(doc, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (doc ->> '$.longitude') IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast(doc ->> '$.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(doc, '$.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (doc ->> '$.speed') IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast(doc ->> '$.speed' AS DOUBLE) END AS speed,
    doc ->> '$.status' AS status,
    doc ->> '$.timestamp' AS "timestamp",
    CASE WHEN regexp_full_match("timestamp",
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN make_timestamp(epoch_us(try_cast(
            "timestamp" || if(regexp_matches("timestamp", '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
            AS TIMESTAMPTZ)))
    END AS event_time
FROM topic_json
