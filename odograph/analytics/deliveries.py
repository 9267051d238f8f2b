"""Delivery lifecycle analytics. Every function takes cleaned events that have an ``event_time``."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from odograph.functions import geo, speeds, times
from odograph.functions.columns import all_not_null, alias_columns
from odograph.operators.quantiles import aggregate_with_percentiles
from odograph.operators.sequences import Sequences, count_of, max_of, min_of
from odograph.schema import DELIVERED, EVENT_ORDER
from odograph.storage import materialize


def is_delivered() -> Column:
    return col("status").eqNullSafe(DELIVERED)


def _first_delivered_time() -> Column:
    """Return an aggregate expression for the time of a delivery's first confirmation."""
    return F.min(when(is_delivered(), col("event_time")))


def delivery_lifecycles(events: DataFrame) -> DataFrame:
    """Return one row per delivery with its timings, delay and vehicle counts, and final status.

    A delivery is ``reopened`` if it reported another status after its first confirmation.
    """
    has_status = col("status").isNotNull()
    latest_status_event = F.max(when(has_status, struct(*EVENT_ORDER, "status")))
    last_open_time = F.max(when(has_status & ~is_delivered(), col("event_time")))
    measures = {
        "first_time": F.min("event_time"),
        "last_time": F.max("event_time"),
        "events": count("*"),
        "delayed_events": count_if(speeds.is_delayed()),
        "vehicles": count_distinct("vehicle_id"),
        "delivered_time": _first_delivered_time(),
        "minutes_to_deliver": times.minutes_between(
            F.min("event_time"), _first_delivered_time()
        ),
        "last_status": latest_status_event["status"],
        "reopened": coalesce(last_open_time > _first_delivered_time(), lit(False)),
    }
    return (
        events.filter(all_not_null("delivery_id"))
        .groupBy("delivery_id")
        .agg(*alias_columns(measures))
    )


def status_periods(events: DataFrame) -> DataFrame:
    """Collapse each delivery's status runs into contiguous validity periods, numbered from 1."""
    is_period_start = ~col("prev_status").eqNullSafe(col("status"))
    is_period_end = col("next_status") != col("status")
    status_events = events.filter(all_not_null("delivery_id", "status"))
    measures = {
        "valid_from": min_of("event_time"),
        "valid_to": max_of(when(is_period_end, col("next_event_time"))),
        "events": count_of(),
    }
    periods = (
        Sequences.of(status_events, ["delivery_id"], EVENT_ORDER)
        .neighbours(previous=["status"], following=["status", "event_time"])
        .runs(is_period_start, ["status"], **measures)
    )
    return periods.select(
        "delivery_id",
        col("run_no").alias("period_no"),
        "status",
        "valid_from",
        "valid_to",
        times.seconds_between("valid_from", "valid_to").alias("dwell_seconds"),
        "events",
    )


def status_paths(events: DataFrame) -> DataFrame:
    """Count deliveries per status path, such as 'arriving>delivered'.

    Each status appears once in a path, so only a delivery's distinct statuses are collected.
    """
    first_occurrences = (
        events.filter(all_not_null("delivery_id", "status"))
        .groupBy("delivery_id", "status")
        .agg(F.min(struct(*EVENT_ORDER)).alias("first_seen"))
    )
    ordered_statuses = sort_array(collect_list(struct("first_seen", "status")))[
        "status"
    ]
    paths = (
        first_occurrences.groupBy("delivery_id")
        .agg(ordered_statuses.alias("statuses"))
        .groupBy(array_join("statuses", ">").alias("path"))
        .agg(
            count("*").alias("deliveries"),
            count_if(array_contains("statuses", DELIVERED)).alias("completed"),
        )
    )
    paths = materialize(paths, "paths")
    share = col("deliveries") / paths.agg(F.sum("deliveries")).scalar()
    return paths.select("path", "deliveries", share.alias("share"), "completed")


def order_by_delivery(events: DataFrame) -> Sequences:
    """Order each delivery's events by time, with confirmations first when timestamps tie."""
    flagged = events.filter(all_not_null("delivery_id")).withColumn(
        "is_open", ~is_delivered()
    )
    return Sequences.of(flagged, ["delivery_id"], ["event_time", "is_open", "event_id"])


def confirmed_reports(deliveries: Sequences, horizon: timedelta) -> DataFrame:
    """Return undelivered events followed by a strictly later confirmation within ``horizon``.

    ``deliveries`` is the output of :func:`order_by_delivery`. Each event gets the
    ``delivered_time`` of the next confirmation, and the ``actual_minutes`` until then.
    """
    confirmation_time = when(is_delivered(), col("event_time"))
    wait_micros = times.micros_between("event_time", "delivered_time")
    return (
        deliveries.after(delivered_time=min_of(confirmation_time))
        .rows.filter(col("is_open") & (wait_micros <= times.to_micros(horizon)))
        .withColumn(
            "actual_minutes", times.minutes_between("event_time", "delivered_time")
        )
    )


def eta_accuracy(events: DataFrame, horizon: timedelta = times.DAY) -> DataFrame:
    """Compute the ETA error against the actual time to delivery, per status and delay flag.

    An event is scored if the vehicle was moving and the delivery was confirmed within ``horizon``.
    A positive error means that the ETA was an overestimate.
    """
    scored = confirmed_reports(order_by_delivery(events), horizon).filter(
        col("speed") > 0
    )
    error = speeds.eta_minutes() - col("actual_minutes")
    errors = scored.select(
        "status",
        speeds.is_delayed().alias("delay_flag"),
        "actual_minutes",
        error.alias("error"),
    ).withColumn("miss", F.abs("error"))
    measures = {
        "events": count("*"),
        "avg_actual_minutes": avg("actual_minutes"),
        "mean_error": avg("error"),
        "mean_abs_error": avg("miss"),
    }
    return aggregate_with_percentiles(
        errors, ["status", "delay_flag"], measures, "miss", {"median_abs_error": 50}
    )


def hourly_concurrency(events: DataFrame) -> DataFrame:
    """Count opened, closed and peak concurrent deliveries for each hour in which any open or close.

    A delivery is open from its first event until its first confirmation, or its last event if never
    confirmed. The running count is computed within each minute first, so the unpartitioned window
    processes at most one row per calendar minute.
    """
    intervals = (
        events.filter(all_not_null("delivery_id"))
        .groupBy("delivery_id")
        .agg(
            F.min("event_time").alias("opened"),
            coalesce(_first_delivered_time(), F.max("event_time")).alias("closed"),
        )
    )
    boundary_counts = (
        intervals.select(
            posexplode(array("opened", "closed")).alias("is_closing", "instant")
        )
        .groupBy("instant")
        .agg(
            F.sum(1 - col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
        .withColumn("minute", times.floor_time("instant", times.MINUTE))
        .withColumn("hour_start", times.floor_time("instant", times.HOUR))
    )
    delta = col("opened") - col("closed")
    totals = [F.sum(name).alias(name) for name in ("opened", "closed")]

    running_delta = F.sum(delta).over(Window.partitionBy("minute").orderBy("instant"))
    # The open count just before a timestamp is in the same hour, unless the timestamp is on the hour.
    prev_running_delta = when(col("instant") > col("hour_start"), running_delta - delta)
    per_minute = (
        boundary_counts.withColumn(
            "peak_rise", greatest(running_delta, prev_running_delta)
        )
        .groupBy("minute", "hour_start")
        .agg(*totals, F.max("peak_rise").alias("peak_rise"))
        .withColumn("open_at_end", F.sum(delta).over(Window.orderBy("minute")))
    )
    return per_minute.groupBy("hour_start").agg(
        *totals,
        F.max(col("open_at_end") - delta + col("peak_rise")).alias("peak_open"),
        max_by("open_at_end", "minute").alias("open_at_end"),
    )


def origin_destination_flows(points: DataFrame) -> DataFrame:
    """Count completed deliveries between map zones, with median and 90th-percentile durations."""
    point = struct(
        *EVENT_ORDER,
        *alias_columns(geo.grid_cell_columns("zone", geo.ZONES_PER_DEGREE)),
    )
    journeys = (
        points.filter(all_not_null("delivery_id"))
        .groupBy("delivery_id")
        .agg(
            F.min(point).alias("origin"),
            F.min(when(is_delivered(), point)).alias("destination"),
        )
        .filter(all_not_null("destination"))
    )
    zone_columns = {
        f"{endpoint}_{axis}": col(f"{endpoint}.zone_{axis}")
        for endpoint in ("origin", "destination")
        for axis in ("row", "col")
    }
    minutes = times.minutes_between("origin.event_time", "destination.event_time")
    durations = journeys.select(*alias_columns(zone_columns), minutes.alias("minutes"))
    percentiles = {"median_minutes": 50, "p90_minutes": 90}
    return aggregate_with_percentiles(
        durations,
        list(zone_columns),
        {"deliveries": count("*")},
        "minutes",
        percentiles,
    )
