SELECT event_id, vehicle_id, delivery_id, driver_name, latitude, longitude, speed, status,
    "timestamp", delay_flag, if(delay_flag, 'Delayed', 'On Schedule') AS delay_label, eta_minutes,
    'gps_update' AS data_type
FROM usable
