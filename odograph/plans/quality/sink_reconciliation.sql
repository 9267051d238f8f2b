WITH in_feed AS (
    SELECT doc ->> '$.vehicle_id' AS vehicle_id, doc ->> '$.delivery_id' AS delivery_id,
        doc ->> '$.timestamp' AS "timestamp", count(*) AS copies
    FROM feed_json WHERE doc IS NOT NULL GROUP BY ALL
),
in_table AS (
    SELECT vehicle_id, delivery_id, "timestamp", count(*) AS copies
    FROM vehicle_tracking GROUP BY ALL
)
SELECT coalesce(f.vehicle_id, t.vehicle_id) AS vehicle_id,
    coalesce(f.delivery_id, t.delivery_id) AS delivery_id,
    coalesce(f."timestamp", t."timestamp") AS "timestamp",
    coalesce(f.copies, 0) AS published, coalesce(t.copies, 0) AS "stored",
    CASE
        WHEN t.copies IS NULL THEN 'not_stored'
        WHEN f.copies IS NULL THEN 'not_published'
        WHEN t.copies > f.copies THEN 'stored_more'
        ELSE 'published_more'
    END AS finding
FROM in_feed AS f FULL JOIN in_table AS t
    ON f.vehicle_id IS NOT DISTINCT FROM t.vehicle_id
    AND f.delivery_id IS NOT DISTINCT FROM t.delivery_id
    AND f."timestamp" IS NOT DISTINCT FROM t."timestamp"
WHERE f.copies IS DISTINCT FROM t.copies
