WITH weekly AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, driver_name, count(*) AS events,
        count(*) FILTER (speed > 80) AS speeding_events,
        count(*) FILTER (speed > 100) AS severe_events, count(*) FILTER (speed < 10) AS slow_events,
        speeding_events / events AS speeding_share
    FROM timed WHERE driver_name IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY speeding_share DESC) AS risk_rank
    FROM weekly
)
SELECT this.*, earlier.risk_rank AS previous_rank
FROM ranked AS this LEFT JOIN ranked AS earlier
    ON this.driver_name = earlier.driver_name AND this.week_start = earlier.week_start + 7
