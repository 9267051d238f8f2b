"""Forecast next week's hourly event volume for each map zone.

The baseline distributes a zone's weekly total by the fleet-wide day-of-week and hour-of-day
seasonality. The more events a zone has in an hour of the week, the more weight its own history for
that hour gets. This preserves local patterns in busy zones and smooths out noise in sparse ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    pmod,
    posexplode,
    timestamp_micros,
    unix_micros,
)

from odograph.functions import geo, times
from odograph.functions.columns import alias_columns
from odograph.storage import materialize

HOURS_PER_WEEK = 168

# Expected event count for an hour of the week at which a zone's own history gets half the weight.
# It is high because events are bursty: a single passing vehicle sends dozens.
_HALF_WEIGHT_EVENTS = 500

_ZONE_KEYS = ["zone_row", "zone_col"]


def forecast_week(
    timed_points: DataFrame, start: datetime, history_weeks: int = 2
) -> DataFrame:
    """Forecast the 168 hours from ``start`` using only the preceding ``history_weeks`` weeks.

    Every zone with history gets one row per hour, including the ``actual_events`` observed so far.
    """
    hour_micros = times.to_micros(times.HOUR)
    hour_offset = floor(
        times.micros_between(times.timestamp_literal(start), "event_time") / hour_micros
    )
    hourly_counts = materialize(
        timed_points.filter(
            hour_offset.between(-history_weeks * HOURS_PER_WEEK, HOURS_PER_WEEK - 1)
        )
        .groupBy(
            *alias_columns(geo.grid_cell_columns("zone", geo.ZONES_PER_DEGREE)),
            pmod(hour_offset, lit(HOURS_PER_WEEK)).cast("int").alias("hour"),
        )
        .agg(
            count_if(hour_offset < 0).alias("past"),
            count_if(hour_offset >= 0).alias("actual"),
        ),
        "zone-hours",
    )
    zone_hours = (
        hourly_counts.groupBy(*_ZONE_KEYS)
        .agg(F.sum("past").alias("zone_total"))
        .filter(col("zone_total") > 0)
        .select(
            "*",
            posexplode(lit(_compute_weekly_seasonality(hourly_counts))).alias(
                "hour", "rhythm"
            ),
        )
        .join(hourly_counts, [*_ZONE_KEYS, "hour"], "left")
        .fillna(0, ["past", "actual"])
    )
    expected = col("zone_total") * col("rhythm")
    correction = (col("past") + _HALF_WEIGHT_EVENTS) / (expected + _HALF_WEIGHT_EVENTS)
    hour_start = (
        unix_micros(times.timestamp_literal(start))
        + col("hour").cast("long") * hour_micros
    )
    return zone_hours.select(
        *_ZONE_KEYS,
        timestamp_micros(hour_start).alias("hour_start"),
        col("actual").alias("actual_events"),
        (expected * correction / history_weeks).alias("predicted_events"),
    )


def _compute_weekly_seasonality(hourly_counts: DataFrame) -> list[float]:
    """Return each hour's share of weekly events: day-of-week share times hour-of-day share."""
    history_by_hour = dict(
        hourly_counts.groupBy("hour").sum("past").take(HOURS_PER_WEEK)
    )
    hourly_totals = [history_by_hour.get(hour, 0) for hour in range(HOURS_PER_WEEK)]
    total = sum(hourly_totals) or 1
    day_shares = [
        sum(hourly_totals[day * 24 : day * 24 + 24]) / total for day in range(7)
    ]
    hour_shares = [sum(hourly_totals[hour::24]) / total for hour in range(24)]
    return [
        day_share * hour_share for day_share in day_shares for hour_share in hour_shares
    ]
