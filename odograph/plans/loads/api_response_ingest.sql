WITH bodies AS (
    SELECT DISTINCT response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        CASE WHEN json_valid(body) THEN
            CASE json_type(body) WHEN 'OBJECT' THEN '[' || body || ']' WHEN 'ARRAY' THEN body END
        END AS items
    FROM api_responses WHERE status_code = 200
),
elements AS (
    SELECT response_id, fetched_at, unnest(json_extract(items, '$[*]')) AS doc,
        unnest(range(json_array_length(items)::BIGINT))::INT AS item_index
    FROM bodies
)
SELECT response_id, item_index, fetched_at,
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
    doc ->> '$.timestamp' AS "timestamp"
FROM elements
WHERE json_type(doc) = 'OBJECT'
