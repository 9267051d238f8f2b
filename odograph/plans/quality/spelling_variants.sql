WITH spellings AS (
    SELECT field_name, spelling, count(*) AS events
    FROM (
        SELECT unnest(['vehicle_id', 'delivery_id', 'driver_name', 'status']) AS field_name,
            unnest([vehicle_id, delivery_id, driver_name, status]) AS spelling
        FROM gps_events
    )
    WHERE trim(spelling, ' ') <> ''
    GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual, first(events) OVER alike AS usual_events
FROM spellings
WINDOW alike AS (
    PARTITION BY field_name, lower(nfc_normalize(trim(spelling, ' ')))
    ORDER BY events DESC, spelling
)
QUALIFY spelling <> usual
