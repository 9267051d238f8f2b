"""Vehicle trajectory and time-series analytics.

Every function takes cleaned events that have an ``event_time``. Those that take ``points`` also
require valid coordinates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from odograph.functions import geo, speeds, times
from odograph.functions.columns import all_not_null, alias_columns
from odograph.operators import polylines
from odograph.operators.sequences import (
    MergeableAggregate,
    Sequences,
    count_of,
    max_of,
    min_of,
    sum_of,
)
from odograph.schema import DELIVERED, EVENT_ORDER, MEASUREMENT_FIELDS
from odograph.storage import materialize

# Movement below this distance is treated as GPS noise, regardless of elapsed time.
GPS_NOISE_KM = 0.1
# Legs slower than this (km/h) are treated as GPS drift from a stationary vehicle.
STATIONARY_SPEED_THRESHOLD = 3

# Partition keys for a track: all of a vehicle's events, or its events for a single delivery.
VEHICLE_TRACK_KEY = ("vehicle_id",)
DELIVERY_TRACK_KEY = ("vehicle_id", "delivery_id")


def _order_by_track(
    events: DataFrame, track: Sequence[str] = VEHICLE_TRACK_KEY
) -> Sequences:
    return Sequences.of(events.filter(all_not_null(*track)), track, EVENT_ORDER)


def compute_legs(
    points: DataFrame,
    also_previous: Sequence[str] = (),
    track: Sequence[str] = VEHICLE_TRACK_KEY,
) -> Sequences:
    """Add ``distance_km`` and ``gap_seconds`` relative to the previous point in each track."""
    lag_columns = ["event_time", "latitude", "longitude", *also_previous]
    distance = geo.great_circle_km(
        "prev_latitude", "prev_longitude", "latitude", "longitude"
    )
    gap = times.seconds_between("prev_event_time", "event_time")
    with_previous = _order_by_track(points, track).neighbours(lag_columns)
    return with_previous.derive(distance_km=distance, gap_seconds=gap)


def implied_kmh() -> Column:
    """Return the implied speed of a :func:`compute_legs` row, or null if its duration is zero."""
    return try_divide(col("distance_km") * 3600, "gap_seconds")


def is_position_jump() -> Column:
    """Check whether a :func:`compute_legs` row covers an implausible distance for its duration."""
    max_plausible_km = speeds.MAX_PLAUSIBLE_SPEED * col("gap_seconds") / 3600
    return col("distance_km") > greatest(lit(GPS_NOISE_KM), max_plausible_km)


def position_jumps(points: DataFrame) -> DataFrame:
    """Find implausible position changes, which indicate bad GPS fixes or trackers sharing an ID."""
    jumps = compute_legs(points, also_previous=["event_id"]).rows.filter(
        is_position_jump()
    )
    return jumps.select(
        "event_id",
        "prev_event_id",
        "vehicle_id",
        "distance_km",
        "gap_seconds",
        implied_kmh().alias("implied_kmh"),
    )


def trips(points: DataFrame, max_gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessionise each vehicle's points into trips numbered from 1, splitting on gaps over ``max_gap``.

    Legs with zero duration or an implausible speed are excluded from the trip distance.
    """
    starts_trip = coalesce(col("gap_seconds") > max_gap.total_seconds(), lit(True))
    is_valid_leg = ~starts_trip & (implied_kmh() <= speeds.MAX_PLAUSIBLE_SPEED)
    trip_distance = sum_of(when(is_valid_leg, col("distance_km")).otherwise(0.0))
    trip_stats = compute_legs(points).runs(
        starts_trip, **_segment_aggregates(), distance_km=trip_distance
    )
    return trip_stats.select(
        "vehicle_id", col("run_no").alias("trip_no"), *_segment_columns(), "distance_km"
    )


def utilisation(
    points: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute moving time, stationary time and distance per vehicle and UTC date.

    Each leg is attributed to its end date. Position jumps and legs spanning a gap longer than
    ``max_gap`` are excluded from the time and distance totals.
    """
    is_valid_leg = (col("gap_seconds") <= max_gap.total_seconds()) & ~is_position_jump()
    is_moving = implied_kmh() >= STATIONARY_SPEED_THRESHOLD

    def sum_valid_legs(column: str, condition: Column) -> Column:
        return F.sum(when(is_valid_leg & condition, col(column)).otherwise(0.0))

    moving_minutes = sum_valid_legs("gap_seconds", is_moving) / 60
    stationary_minutes = sum_valid_legs("gap_seconds", ~is_moving) / 60
    daily_groups = compute_legs(points).rows.groupBy(
        "vehicle_id", times.utc_date("event_time").alias("event_date")
    )
    return daily_groups.agg(
        count("*").alias("events"),
        moving_minutes.alias("moving_minutes"),
        stationary_minutes.alias("standing_minutes"),
        try_divide(moving_minutes, moving_minutes + stationary_minutes).alias(
            "moving_share"
        ),
        sum_valid_legs("distance_km", is_moving).alias("distance_km"),
    )


def detours(points: DataFrame) -> DataFrame:
    """Compare each confirmed delivery's driven distance with the direct distance between its endpoints.

    ``detour_factor`` is null when it would be unreliable: the track contains a position jump, or its
    endpoints are within ``GPS_NOISE_KM`` of each other.
    """
    point = struct(*EVENT_ORDER, "latitude", "longitude")
    endpoint_coords = (
        agg_func(point)[axis]
        for agg_func in (F.min, F.max)
        for axis in ("latitude", "longitude")
    )
    measures = {
        "is_confirmed": bool_or(col("status") == DELIVERED),
        "events": count("*"),
        "jumps": count_if(is_position_jump()),
        "driven_km": F.sum(
            when(~is_position_jump(), col("distance_km")).otherwise(0.0)
        ),
        "direct_km": geo.great_circle_km(*endpoint_coords),
    }
    delivery_groups = compute_legs(points, track=DELIVERY_TRACK_KEY).rows.groupBy(
        *DELIVERY_TRACK_KEY
    )
    confirmed = (
        delivery_groups.agg(*alias_columns(measures))
        .filter("is_confirmed")
        .drop("is_confirmed")
    )
    is_reliable = (col("jumps") == 0) & (col("direct_km") > GPS_NOISE_KM)
    detour_factor = when(is_reliable, col("driven_km") / col("direct_km"))
    return confirmed.withColumn("detour_factor", detour_factor)


def speed_episodes(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Group consecutive speeding or slow events into episodes, splitting on gaps over ``max_gap``."""
    speed_category = when(speeds.is_speeding(), "speeding").when(
        speeds.is_slow(), "slow"
    )
    is_within_gap = times.micros_between(
        "prev_event_time", "event_time"
    ) <= times.to_micros(max_gap)
    continues_episode = coalesce(
        (col("kind") == col("prev_kind")) & is_within_gap, lit(False)
    )
    first_event_id = max_of(when(~continues_episode, col("event_id")))
    return (
        _order_by_track(events.withColumn("kind", speed_category))
        .neighbours(previous=["kind", "event_time"])
        .runs(
            ~continues_episode,
            ["kind"],
            first_event_id=first_event_id,
            **_segment_aggregates(),
        )
        .filter(all_not_null("kind"))
        .select("first_event_id", "vehicle_id", "kind", *_segment_columns())
    )


def span_aggregates() -> dict[str, MergeableAggregate]:
    """Return aggregates for the start time, end time and event count of a run of events."""
    time_bounds = {"start_time": min_of("event_time"), "end_time": max_of("event_time")}
    return time_bounds | {"events": count_of()}


def _segment_aggregates() -> dict[str, MergeableAggregate]:
    return span_aggregates() | {
        "speed_sum": sum_of("speed"),
        "max_speed": max_of("speed"),
    }


def _segment_columns() -> list[Column | str]:
    return [
        *span_aggregates(),
        (col("speed_sum") / col("events")).alias("avg_speed"),
        "max_speed",
    ]


def resample(
    points: DataFrame,
    interval: timedelta = times.MINUTE,
    max_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Resample each vehicle's position, speed and status at every ``interval`` boundary.

    Between points at most ``max_gap`` apart, measurements are linearly interpolated and status is
    forward-filled. Longer gaps are not filled. For duplicate timestamps, the lowest event ID is used.
    """
    inverted_event_id = bitwise_not("event_id").alias("earliest")
    point = struct("event_time", inverted_event_id, *MEASUREMENT_FIELDS, "status")
    gap = times.micros_between("last.event_time", "event_time")
    with_previous = (
        _order_by_track(points)
        .before(last=max_of(point))
        .rows.filter(~gap.eqNullSafe(0))
    )

    # Each point generates the samples in the range (previous event time, current event time].
    range_start = when(
        gap <= times.to_micros(max_gap), col("last.event_time")
    ).otherwise(times.shift_timestamp("event_time", -times.MICROSECOND))
    first_bucket = times.time_bucket_index(range_start, interval) + 1
    last_bucket = times.time_bucket_index("event_time", interval)
    samples = with_previous.withColumn(
        "slot",
        explode(when(first_bucket <= last_bucket, sequence(first_bucket, last_bucket))),
    )

    sample_time = times.time_bucket_start("slot", interval)
    is_observed = sample_time == col("event_time")
    elapsed_fraction = times.micros_between("last.event_time", sample_time) / gap
    interpolated = {
        name: col(f"last.{name}") + (col(name) - col(f"last.{name}")) * elapsed_fraction
        for name in MEASUREMENT_FIELDS
    } | {"status": col("last.status")}
    values = {
        name: when(is_observed, col(name)).otherwise(interpolated[name])
        for name in interpolated
    }
    return samples.select(
        "vehicle_id",
        sample_time.alias("sample_time"),
        *alias_columns(values),
        is_observed.alias("observed"),
    )


def simplified_routes(
    points: DataFrame, tolerance_degrees: float = 0.0005
) -> DataFrame:
    """Simplify each route's polyline to within ``tolerance_degrees`` and return the remaining points.

    A route is the sequence of points for one vehicle, delivery and driver.
    """
    route_key = ["vehicle_id", "delivery_id", "driver_name"]
    simplified = polylines.simplify(
        points.filter(all_not_null(*route_key)),
        route_key,
        EVENT_ORDER,
        tolerance_degrees,
    )
    return simplified.select(
        "event_id",
        "vehicle_id",
        "delivery_id",
        "latitude",
        "longitude",
        "point_no",
        col("line_points").alias("route_points"),
    )


def rolling_delay(events: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day metrics per vehicle, with the fleet's 7-day delay share."""
    daily_stats = materialize(
        events.filter(all_not_null("vehicle_id"))
        .groupBy("vehicle_id", times.utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("events"),
            count_if(speeds.is_delayed()).alias("delayed_events"),
            F.sum("speed").alias("speed_sum"),
        ),
        "vehicle-days",
    )
    delay_share = F.sum("delayed_events") / F.sum("events")
    fleet_stats = (
        daily_stats.withColumn(
            "event_date", explode(times.week_dates_from("event_date"))
        )
        .groupBy("event_date")
        .agg(delay_share.alias("fleet_delay_share_7d"))
    )
    # Each window partition and the broadcast table stay small, with at most one row per date.
    window_7d = (
        Window.partitionBy("vehicle_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    events_7d = F.sum("events").over(window_7d)
    return daily_stats.join(broadcast(fleet_stats), "event_date").select(
        "vehicle_id",
        "event_date",
        "events",
        "delayed_events",
        events_7d.alias("events_7d"),
        (F.sum("speed_sum").over(window_7d) / events_7d).alias("avg_speed_7d"),
        (F.sum("delayed_events").over(window_7d) / events_7d).alias("delay_share_7d"),
        "fleet_delay_share_7d",
    )
