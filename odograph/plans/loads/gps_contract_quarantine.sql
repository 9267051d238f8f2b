SELECT kafka_partition, kafka_offset, bad_fields = '' AS accepted, bad_fields
FROM (
    SELECT *, concat_ws(',',
        if(vehicle_id IS NULL, 'vehicle_id', NULL), if(delivery_id IS NULL, 'delivery_id', NULL),
        if(driver_name IS NULL, 'driver_name', NULL), if(latitude IS NULL, 'latitude', NULL),
        if(longitude IS NULL, 'longitude', NULL), if(speed IS NULL, 'speed', NULL),
        if(status IS NULL, 'status', NULL), if(event_time IS NULL, 'timestamp', NULL)
    ) AS bad_fields
    FROM decoded
)
