SELECT sum((speed > 80)::INT)::BIGINT AS speeding_events,
    sum((speed < 10)::INT)::BIGINT AS slow_events,
    round(avg(speed), 2) AS overall_avg_speed, round(max(speed), 2) AS max_speed_observed,
    count(DISTINCT vehicle_id) FILTER (speed > 100) AS vehicles_exceeding_100kmh
FROM usable
