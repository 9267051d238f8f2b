"""Queries for the dashboard panels.

Every panel takes decoded feed events: either the whole feed or the buffer of its latest events.
Panels ignore events with a null speed, and use the delay flag reported in each event.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    grouping,
    least,
    lit,
    row_number,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from odograph.functions import times
from odograph.functions.columns import all_not_null, alias_columns
from odograph.operators.messages import decode_feed
from odograph.schema import ARRIVAL_ORDER, MESSAGE_ID_FIELDS

BUFFER_SIZE = 1000
HISTOGRAM_BINS = 20
PANEL_VEHICLES = 10
LATEST_EVENTS = 20


def _filter_displayable_events(feed: DataFrame, *required_columns: str) -> DataFrame:
    return feed.filter(all_not_null("speed", *required_columns))


def get_latest_arrivals(df: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows by arrival, using a per-partition top-N, not a full sort."""
    return df.orderBy(*map(desc, ARRIVAL_ORDER)).limit(count)


def build_event_buffer(messages: DataFrame, size: int = BUFFER_SIZE) -> DataFrame:
    """Decode feed messages and return the latest ``size`` events.

    Malformed messages are excluded. They are rare, so parsing only the latest ``2 * size`` messages
    nearly always fills the buffer. If it does not, fall back to parsing all messages.
    """
    tail = decode_feed(
        get_latest_arrivals(_filter_recent_messages(messages, 2 * size), 2 * size)
    )
    return get_latest_arrivals(
        tail if tail.count() >= size else decode_feed(messages), size
    )


def _filter_recent_messages(messages: DataFrame, count: int) -> DataFrame:
    """Filter by the latest whole-second cutoff that keeps at least ``count`` messages, if any.

    Finding the cutoff reads only arrival times, and lets the scan skip all earlier payloads.
    """
    per_second = messages.groupBy(unix_seconds("kafka_time").alias("second")).count()
    running_count = 0
    for second, message_count in per_second.orderBy(desc("second")).take(count):
        running_count += message_count
        if running_count >= count:
            return messages.filter(col("kafka_time") >= timestamp_seconds(lit(second)))
    return messages


def key_metrics(feed: DataFrame) -> DataFrame:
    """Return one row of summary metrics, with zeros and 'N/A' when there are no events.

    ``buffered`` counts all input events; the other metrics use only those with a non-null speed.
    """
    has_speed = col("speed").isNotNull()
    group_stats = feed.groupingSets(
        [("status",), ("vehicle_id",)], "status", "vehicle_id"
    ).agg(
        (grouping("status") == 0).alias("by_status"),
        F.count("*").alias("buffered"),
        F.count("speed").alias("events"),
        F.sum("speed").alias("speed_sum"),
        count_if(has_speed & col("delay_flag")).alias("delays"),
    )
    buffered_count, event_count, speed_sum, delay_count = (
        coalesce(F.sum(when(col("by_status"), col(name))), lit(0))
        for name in ("buffered", "events", "speed_sum", "delays")
    )
    has_events = col("events") > 0
    sort_key = struct((-col("events")).alias("fewest"), "status")
    top_status = F.min(when(has_events & col("status").isNotNull(), sort_key))
    measures = {
        "buffered": buffered_count,
        "total_events": event_count,
        "avg_speed": F.round(speed_sum / greatest(event_count, lit(1)), 2),
        "active_vehicles": F.count(when(has_events, col("vehicle_id"))),
        "delay_count": delay_count,
        "delay_pct": F.round(100 * delay_count / greatest(event_count, lit(1)), 1),
        "top_status": coalesce(top_status["status"], lit("N/A")),
        "top_status_count": coalesce(-top_status["fewest"], lit(0)),
    }
    return group_stats.agg(*alias_columns(measures))


def _compute_shares(df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count("*").alias("events"))
    total = counts.agg(F.sum("events")).scalar()
    return counts.withColumn("share", col("events") / total).orderBy(
        desc("events"), key
    )


def status_shares(feed: DataFrame) -> DataFrame:
    """Return the event count and share per status, most frequent first."""
    return _compute_shares(_filter_displayable_events(feed, "status"), "status")


def delay_shares(feed: DataFrame) -> DataFrame:
    """Return counts and shares of delayed and on-time events, ignoring null delay flags."""
    label = when(col("delay_flag"), "Delayed").otherwise("On Time")
    return _compute_shares(
        _filter_displayable_events(feed, "delay_flag").withColumn("delay_label", label),
        "delay_label",
    )


def vehicle_stats(feed: DataFrame) -> DataFrame:
    """Return speed statistics and the delayed event count per vehicle, ordered by vehicle id."""
    measures = {
        "avg_speed": F.round(avg("speed"), 2),
        "max_speed": F.round(F.max("speed"), 2),
        "min_speed": F.round(F.min("speed"), 2),
        "delays": count_if("delay_flag"),
    }
    by_vehicle = _filter_displayable_events(feed, "vehicle_id").groupBy("vehicle_id")
    return by_vehicle.agg(*alias_columns(measures)).orderBy("vehicle_id")


def _add_row_number(small_df: DataFrame, *order_by: str) -> DataFrame:
    return small_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def vehicle_panel(feed: DataFrame, vehicles: int = PANEL_VEHICLES) -> DataFrame:
    """Return statistics for the first vehicles by id, numbered from 1."""
    return _add_row_number(vehicle_stats(feed).limit(vehicles), "vehicle_id")


def speed_histogram(feed: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return the non-empty bins of an equal-width speed histogram, each with the overall mean.

    Bins span the minimum to the maximum speed, with the maximum in the last bin. Bounds and bins
    are both derived from counts per distinct speed, so the feed is parsed only once.
    """
    counts = (
        _filter_displayable_events(feed)
        .groupBy("speed")
        .agg(F.count("*").alias("events"))
    )
    overall_stats = struct(
        F.min("speed").alias("low"),
        ((F.max("speed") - F.min("speed")) / bins).alias("width"),
        (F.sum(col("speed") * col("events")) / F.sum("events")).alias("mean"),
    )
    min_speed = col("overall.low")
    width = col("overall.width")
    bin_index = when(width > 0, floor((col("speed") - min_speed) / width)).otherwise(0)
    binned = (
        counts.withColumn("overall", counts.agg(overall_stats).scalar())
        .groupBy(least(bin_index, lit(bins - 1)).cast("int").alias("bin"), "overall")
        .agg(F.sum("events").alias("events"))
    )
    return binned.select(
        "bin",
        (min_speed + col("bin") * width).alias("bin_start"),
        (min_speed + (col("bin") + 1) * width).alias("bin_end"),
        "events",
        col("overall.mean").alias("mean_speed"),
    ).orderBy("bin")


def geo_spread(feed: DataFrame) -> DataFrame:
    """Return one row with the count, centre and span of the positions."""
    axes = {"lat": "latitude", "lon": "longitude"}
    centres = {f"{prefix}_center": avg(axis) for prefix, axis in axes.items()}
    spans = {
        f"{prefix}_span": F.max(axis) - F.min(axis) for prefix, axis in axes.items()
    }
    rounded = {name: F.round(measure, 4) for name, measure in (centres | spans).items()}
    return _filter_displayable_events(feed, *axes.values()).agg(
        F.count("*").alias("positions"), *alias_columns(rounded)
    )


def map_points(feed: DataFrame) -> DataFrame:
    """Return events with coordinates for the map, including their tooltip fields."""
    return _filter_displayable_events(feed, "latitude", "longitude").select(
        *MESSAGE_ID_FIELDS,
        "vehicle_id",
        "driver_name",
        "status",
        "latitude",
        "longitude",
        "speed",
    )


def latest_events(feed: DataFrame, count: int = LATEST_EVENTS) -> DataFrame:
    """Return the latest events by arrival, numbered from the oldest and rounded for display."""
    latest = _add_row_number(
        get_latest_arrivals(_filter_displayable_events(feed), count), *ARRIVAL_ORDER
    )
    rounded = {name: F.round(name, 2) for name in ("speed", "eta_minutes")}
    return latest.withColumns(rounded).drop("kafka_time")


def minute_trend(feed: DataFrame) -> DataFrame:
    """Return the mean speed and the count of events with a vehicle id, per event-time minute."""
    minute = times.floor_time("event_time", times.MINUTE).alias("event_minute")
    return (
        _filter_displayable_events(feed, "event_time")
        .groupBy(minute)
        .agg(
            avg("speed").alias("avg_speed"), F.count("vehicle_id").alias("event_count")
        )
    )


PANELS = {
    "key_metrics": key_metrics,
    "status_shares": status_shares,
    "delay_shares": delay_shares,
    "vehicle_panel": vehicle_panel,
    "speed_histogram": speed_histogram,
    "map_points": map_points,
    "geo_spread": geo_spread,
    "latest_events": latest_events,
    "minute_trend": minute_trend,
}
