WITH dated AS (SELECT *, event_time::DATE AS event_date FROM timed WHERE vehicle_id IS NOT NULL)
SELECT DISTINCT ON (vehicle_id, event_date) vehicle_id, event_date,
    count(*) OVER own_day AS events, count(*) FILTER (delay_flag) OVER own_day AS delayed_events,
    count(*) OVER own_week AS events_7d, avg(speed) OVER own_week AS avg_speed_7d,
    avg(delay_flag::INT) OVER own_week AS delay_share_7d,
    avg(delay_flag::INT) OVER fleet_week AS fleet_delay_share_7d
FROM dated
WINDOW own_day AS (PARTITION BY vehicle_id, event_date),
    own_week AS (PARTITION BY vehicle_id ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING),
    fleet_week AS (ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
