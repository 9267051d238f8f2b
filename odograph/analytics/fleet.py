"""Fleet-wide metrics. The first eight are the sections of the metrics report.

Functions take cleaned and enriched events unless noted otherwise. Results are unordered: sorting
needs an extra shuffle, so it is left to the caller.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    grouping,
    stddev_samp,
    try_divide,
    when,
)

from odograph.functions import speeds, times
from odograph.functions.columns import alias_columns, round_half_up
from odograph.operators.sequences import Sequences


def _rounded_mean(column: str, decimals: int) -> Column:
    return F.round(avg(column), decimals)


def summary_measures() -> dict[str, Column]:
    return {
        "total_events": count("*"),
        "average_speed": avg("speed"),
        "min_speed": F.min("speed"),
        "max_speed": F.max("speed"),
        "speed_stddev": stddev_samp("speed"),
        "avg_latitude": avg("latitude"),
        "avg_longitude": avg("longitude"),
        "min_latitude": F.min("latitude"),
        "max_latitude": F.max("latitude"),
        "min_longitude": F.min("longitude"),
        "max_longitude": F.max("longitude"),
        "unique_statuses": count_distinct("status"),
        "unique_vehicles": count_distinct("vehicle_id"),
        "unique_deliveries": count_distinct("delivery_id"),
        "unique_drivers": count_distinct("driver_name"),
        "avg_eta_minutes": avg("eta_minutes"),
        "min_eta_minutes": F.min("eta_minutes"),
        "max_eta_minutes": F.max("eta_minutes"),
    }


def spatial_measures() -> dict[str, Column]:
    axes = ("latitude", "longitude")
    measures = (
        {f"center_{axis}": avg(axis) for axis in axes}
        | {f"{axis}_range": F.max(axis) - F.min(axis) for axis in axes}
        | {f"{axis}_spread": stddev_samp(axis) for axis in axes}
    )
    return {name: F.round(measure, 4) for name, measure in measures.items()}


def safety_measures() -> dict[str, Column]:
    severely_speeding_vehicle = when(speeds.is_severely_speeding(), col("vehicle_id"))
    return {
        "speeding_events": F.sum(speeds.is_speeding().cast("long")),
        "slow_events": F.sum(speeds.is_slow().cast("long")),
        "overall_avg_speed": _rounded_mean("speed", 2),
        "max_speed_observed": F.round(F.max("speed"), 2),
        "vehicles_exceeding_100kmh": count_distinct(severely_speeding_vehicle),
    }


def summary(events: DataFrame) -> DataFrame:
    """Return one row of speed, position and ETA statistics, with exact distinct counts."""
    return events.agg(*alias_columns(summary_measures()))


def spatial_spread(events: DataFrame) -> DataFrame:
    """Return one row with the centre, range and standard deviation of all positions."""
    return events.agg(*alias_columns(spatial_measures()))


def safety(events: DataFrame) -> DataFrame:
    """Return one row with counts of speeding events, slow events and severely speeding vehicles."""
    return events.agg(*alias_columns(safety_measures()))


def status_measures() -> dict[str, Column]:
    return {
        "count": count("*"),
        "avg_speed": _rounded_mean("speed", 2),
        "avg_eta": _rounded_mean("eta_minutes", 2),
        "avg_latitude": _rounded_mean("latitude", 4),
        "avg_longitude": _rounded_mean("longitude", 4),
    }


def status_breakdown(events: DataFrame) -> DataFrame:
    """Return the event count and mean speed, ETA and position per status."""
    return events.groupBy("status").agg(*alias_columns(status_measures()))


def delay_comparison(events: DataFrame) -> DataFrame:
    """Return counts, means and medians for delayed and on-time events.

    Medians are reported to two decimals, so a histogram with bins of 0.01 gives exact results.
    Its size grows with the range of the values, not with the number of events or tasks.
    """
    unpivoted = events.select(
        "delay_flag", "speed", col("eta_minutes").alias("eta")
    ).unpivot("delay_flag", ["speed", "eta"], "measure", "value")
    rounded_value = round_half_up(col("value"), 2).alias("hundredth")
    histogram = unpivoted.groupBy("delay_flag", "measure", rounded_value).agg(
        count("value").alias("events"), F.sum("value").alias("total")
    )
    window = Window.partitionBy("delay_flag", "measure")
    running_count = F.sum("events").over(window.orderBy("hundredth"))
    upper_half = when(
        2 * running_count >= F.sum("events").over(window), col("hundredth")
    )

    def column_for(measure: str, column: str) -> Column:
        return when(col("measure") == measure, col(column))

    def mean(measure: str) -> Column:
        return F.round(
            try_divide(
                F.sum(column_for(measure, "total")),
                F.sum(column_for(measure, "events")),
            ),
            2,
        )

    measures = {
        "count": F.sum(column_for("speed", "events")),
        "avg_speed": mean("speed"),
        "avg_eta": mean("eta"),
        "median_speed": F.min(column_for("speed", "upper_half")),
        "median_eta": F.min(column_for("eta", "upper_half")),
    }
    ranked = histogram.repartition("delay_flag").withColumn("upper_half", upper_half)
    return ranked.groupBy("delay_flag").agg(*alias_columns(measures))


def vehicle_measures() -> dict[str, Column]:
    update_count = count("*")
    delayed_count = count_if("delay_flag")
    return {
        "total_updates": update_count,
        "avg_speed": _rounded_mean("speed", 2),
        "max_speed": F.round(F.max("speed"), 2),
        "min_speed": F.round(F.min("speed"), 2),
        "delayed_updates": delayed_count,
        "on_time_updates": count_if(~col("delay_flag")),
        "avg_eta": _rounded_mean("eta_minutes", 2),
        "avg_latitude": _rounded_mean("latitude", 4),
        "avg_longitude": _rounded_mean("longitude", 4),
        "delay_percentage": F.round(100 * delayed_count / update_count, 2),
    }


def vehicle_performance(events: DataFrame) -> DataFrame:
    """Return update counts, speed statistics, delays and mean position per vehicle and driver."""
    return events.groupBy("vehicle_id", "driver_name").agg(
        *alias_columns(vehicle_measures())
    )


def hour_of_day() -> Column:
    return times.utc_hour(times.parse_event_time("timestamp")).alias("hour_of_day")


def hourly_measures() -> dict[str, Column]:
    return {
        "events": count("*"),
        "avg_speed": _rounded_mean("speed", 2),
        "delays": count_if("delay_flag"),
    }


def hourly(events: DataFrame) -> DataFrame:
    """Return count, mean speed and delays per UTC hour of day (null for unparseable timestamps)."""
    return events.groupBy(hour_of_day()).agg(*alias_columns(hourly_measures()))


def order_by_raw_timestamp(events: DataFrame, tie_break: Sequence[str]) -> Sequences:
    """Order each delivery's events by raw timestamp string, so unparseable values also sort."""
    return Sequences.of(events, ["delivery_id"], ["timestamp", *tie_break])


def add_adjacent_statuses(
    events: DataFrame, tie_break: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return each event with the previous and next status of its delivery."""
    ordered = order_by_raw_timestamp(events, tie_break)
    return ordered.neighbours(previous=["status"], following=["status"]).rows.select(
        *tie_break,
        "delivery_id",
        "vehicle_id",
        "timestamp",
        "status",
        "prev_status",
        "next_status",
    )


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Count rows per ``prev_status`` and ``status``, excluding rows with a null ``prev_status``."""
    return (
        transitions.filter(col("prev_status").isNotNull())
        .groupBy("prev_status", "status")
        .agg(count("*").alias("transition_count"))
    )


def status_transitions(
    events: DataFrame, tie_break: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Count transitions between consecutive statuses within a delivery."""
    transitions = (
        order_by_raw_timestamp(events, tie_break).neighbours(previous=["status"]).rows
    )
    return count_transitions(transitions)


def window_counts(timed_events: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Count events per tumbling event-time window, for a batch or streaming DataFrame."""
    counts = timed_events.groupBy(F.window("event_time", duration)).count()
    return counts.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        col("count").alias("delivery_count"),
    )


def calendar_rollup(timed_events: DataFrame) -> DataFrame:
    """Roll up activity, speed and delays by date and hour, date, weekday and hour, and in total.

    A rollup with exact distinct counts expands the input twelvefold, so events are pre-aggregated
    to one row per hour, vehicle and delivery.
    """
    pre_aggregated = (
        timed_events.groupBy(
            times.utc_date("event_time").alias("event_date"),
            times.utc_hour("event_time").alias("hour_of_day"),
            "vehicle_id",
            "delivery_id",
        )
        .agg(
            count("*").alias("events"),
            F.sum("speed").alias("speed_sum"),
            count_if(speeds.is_delayed()).alias("delays"),
        )
        .withColumn("day_of_week", dayofweek("event_date"))
    )
    by_date = grouping("event_date") == 0
    by_hour = grouping("hour_of_day") == 0
    grain = (
        when(by_date & by_hour, "date_hour")
        .when(by_date, "date")
        .when(by_hour, "weekday_hour")
        .otherwise("total")
    )
    measures = {
        "events": F.sum("events"),
        "vehicles": count_distinct("vehicle_id"),
        "deliveries": count_distinct("delivery_id"),
        "avg_speed": F.sum("speed_sum") / F.sum("events"),
        "delays": F.sum("delays"),
    }
    keys = ("event_date", "day_of_week", "hour_of_day")
    grains = [
        ("event_date", "hour_of_day"),
        ("event_date",),
        ("day_of_week", "hour_of_day"),
        (),
    ]
    rolled_up = pre_aggregated.groupingSets(grains, *keys).agg(
        grain.alias("grain"), *alias_columns(measures)
    )
    return rolled_up.select("grain", *keys, *measures)
