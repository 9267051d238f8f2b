SELECT event_id, event_time, hour(event_time)::INT AS hour_of_day,
    (dayofweek(event_time) + 1)::INT AS day_of_week,
    strftime(event_time, '%Y-%m-%d') AS event_date, date_trunc('minute', event_time) AS event_minute
FROM archived
