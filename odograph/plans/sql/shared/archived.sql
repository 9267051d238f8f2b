SELECT *,
    CASE WHEN regexp_full_match("timestamp",
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN make_timestamp(epoch_us(try_cast(
            "timestamp" || if(regexp_matches("timestamp", '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
            AS TIMESTAMPTZ)))
    END AS event_time
FROM gps_events
