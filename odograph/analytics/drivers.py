"""Driver safety, shift and vehicle assignment analytics. Every function takes cleaned events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from odograph.functions import speeds, times
from odograph.functions.columns import all_not_null
from odograph.operators.buckets import join_across_owners
from odograph.operators.components import with_components
from odograph.operators.sequences import Sequences, sum_of
from odograph.operators.sessions import merge_sessions, sessions
from odograph.storage import materialize

# Width of the time buckets used as a join key to find overlapping assignments.
_OVERLAP_BUCKET_DURATION = timedelta(minutes=15)


def _filter_with_driver_and_vehicle(events: DataFrame) -> DataFrame:
    return events.filter((col("driver_name") != "") & (col("vehicle_id") != ""))


def safety_ranking(timed_events: DataFrame) -> DataFrame:
    """Rank drivers within each week by their share of speeding events, riskiest first.

    Ties get the same rank. ``previous_rank`` is from the immediately preceding week.
    """
    week = times.week_start(times.utc_date("event_time")).alias("week_start")
    speeding_count = count_if(speeds.is_speeding())
    weekly_stats = materialize(
        timed_events.filter(all_not_null("driver_name"))
        .groupBy(week, "driver_name")
        .agg(
            count("*").alias("events"),
            speeding_count.alias("speeding_events"),
            count_if(speeds.is_severely_speeding()).alias("severe_events"),
            count_if(speeds.is_slow()).alias("slow_events"),
            (speeding_count / count("*")).alias("speeding_share"),
        ),
        "driver-weeks",
    )
    rank_keys = ["week_start", "speeding_share"]
    ranks = (
        Sequences.of(
            weekly_stats.groupBy(*rank_keys).count(), ["week_start"], ["speeding_share"]
        )
        .after(riskier=sum_of("count"))
        .rows.select(*rank_keys, (coalesce("riskier", lit(0)) + 1).alias("risk_rank"))
    )
    # Window partitions stay small: a driver has at most one row per calendar week.
    driver_window = Window.partitionBy("driver_name").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(driver_window)) == 7
    return weekly_stats.join(materialize(ranks, "ranks"), rank_keys).select(
        *weekly_stats.columns,
        "risk_rank",
        when(is_consecutive, lag("risk_rank").over(driver_window)).alias(
            "previous_rank"
        ),
    )


def shifts(
    timed_events: DataFrame,
    shift_gap: timedelta = timedelta(hours=6),
    break_gap: timedelta = timedelta(minutes=15),
    max_stint: timedelta = timedelta(hours=4, minutes=30),
) -> DataFrame:
    """Sessionize each driver's events into shifts, for checking working-time and break rules.

    A gap longer than ``break_gap`` is a break and ends a stint; one longer than ``shift_gap`` ends
    the shift. ``missed_break`` flags a shift with a stint longer than ``max_stint``.
    """
    stints = sessions(
        timed_events.filter(col("driver_name") != ""), ["driver_name"], break_gap
    )
    stint_micros = times.micros_between("start_time", "end_time")
    micros_per_minute = times.to_micros(times.MINUTE)
    return merge_sessions(
        stints,
        ["driver_name"],
        shift_gap,
        (count("*") - 1).alias("breaks"),
        (F.sum(stint_micros) / micros_per_minute).alias("working_minutes"),
        (F.max(stint_micros) / micros_per_minute).alias("longest_stint_minutes"),
        (F.max(stint_micros) > times.to_micros(max_stint)).alias("missed_break"),
    )


def assignment_conflicts(timed_events: DataFrame) -> DataFrame:
    """Find pairs of vehicles assigned to the same driver at overlapping times.

    An assignment spans a driver's first to last event for a vehicle and date. Two overlap if and
    only if the later one starts during the earlier, so each assignment is joined only to those that
    start in the time buckets it covers, and every conflict is found once.
    """
    date = times.utc_date("event_time").alias("event_date")
    assignments = materialize(
        _filter_with_driver_and_vehicle(timed_events)
        .groupBy("driver_name", date, "vehicle_id")
        .agg(F.min("event_time").alias("start"), F.max("event_time").alias("end")),
        "assignments",
    )
    first_bucket, last_bucket = (
        times.time_bucket_index(bound, _OVERLAP_BUCKET_DURATION)
        for bound in ("start", "end")
    )
    pairs = join_across_owners(
        residents=assignments.withColumn("slot", first_bucket),
        visitors=assignments.withColumn(
            "slot", explode(sequence(first_bucket, last_bucket))
        ),
        bucket=["driver_name", "slot"],
        owner="vehicle_id",
    )
    earlier, later = (
        struct(f"{side}.start", f"{side}.vehicle_id")
        for side in ("visitor", "resident")
    )
    vehicle_columns = ("visitor.vehicle_id", "resident.vehicle_id")
    return pairs.filter(
        (earlier < later) & (later["start"] <= col("visitor.end"))
    ).select(
        "driver_name",
        "visitor.event_date",
        least(*vehicle_columns).alias("vehicle_a"),
        greatest(*vehicle_columns).alias("vehicle_b"),
        col("resident.start").alias("overlap_start"),
        least("visitor.end", "resident.end").alias("overlap_end"),
    )


def vehicle_pools(events: DataFrame) -> DataFrame:
    """Group vehicles into pools: connected components of vehicles linked by shared drivers.

    A pool's id is its smallest vehicle id. Linking each driver's vehicles to one anchor vehicle
    yields the same components as linking every pair.
    """
    vehicle_drivers = (
        _filter_with_driver_and_vehicle(events)
        .select("vehicle_id", "driver_name")
        .distinct()
    )
    vehicle_drivers = materialize(vehicle_drivers, "vehicle-drivers")
    anchors = vehicle_drivers.groupBy("driver_name").agg(
        F.min("vehicle_id").alias("anchor")
    )
    links = vehicle_drivers.join(materialize(anchors, "anchors"), "driver_name")

    # Count each driver only on their anchor vehicle to avoid double counting within a pool.
    vehicles = links.groupBy("vehicle_id").agg(
        count_if(col("vehicle_id") == col("anchor")).alias("drivers")
    )
    edges = links.select(col("vehicle_id").alias("a"), col("anchor").alias("b"))
    members = materialize(
        with_components(vehicles, "vehicle_id", edges), "pool-members"
    )
    pools = members.groupBy("component").agg(
        F.min("vehicle_id").alias("pool_id"),
        count("*").alias("pool_vehicles"),
        F.sum("drivers").alias("pool_drivers"),
    )
    return members.join(materialize(pools, "pools"), "component").drop(
        "component", "drivers"
    )
