SELECT unnest(['metrics_reports', 'tracking_table', 'dashboard_feed']) AS sink, *
FROM (
    SELECT count(*) AS events, count(*) FILTER (delay_flag) AS delayed_events,
        avg(speed) AS avg_speed, max(eta_minutes) AS max_eta_minutes
    FROM live
)
