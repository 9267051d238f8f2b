"""Data quality checks for faulty trackers, duplicates, schema drift, ingestion lag and lost messages."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collate,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    min_by,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, StringType, VariantType

from odograph.functions import times
from odograph.functions.columns import all_not_null, is_finite, alias_columns
from odograph.functions.payloads import json_outline, json_type
from odograph.operators.messages import decode_events, with_payload
from odograph.operators.prepare import (
    CLOCK_TOLERANCE,
    has_coordinates,
    with_valid_event_time,
)
from odograph.operators.quantiles import aggregate_with_percentiles
from odograph.operators.sections import union_sections
from odograph.operators.sequences import Sequences
from odograph.schema import EVENT_FIELDS, EVENT_KEY_FIELDS
from odograph.storage import materialize

_REPORT_KEY = ("vehicle_id", "timestamp")


def cleaning_outcomes(raw_events: DataFrame) -> DataFrame:
    """Count the events that cleaning keeps per vehicle, and those it rejects by first failed check."""
    has_coordinates_and_speed = has_coordinates() & is_finite("speed")
    valid_count = count_if(has_coordinates_and_speed & (col("speed") >= 0))
    measures = {
        "events": count("*"),
        "bad_coordinates": count_if(~has_coordinates()),
        "missing_speed": count_if(has_coordinates() & ~has_coordinates_and_speed),
        "negative_speed": count_if(has_coordinates_and_speed & (col("speed") < 0)),
        "kept": valid_count,
        "kept_share": valid_count / count("*"),
    }
    return raw_events.groupBy("vehicle_id").agg(*alias_columns(measures))


def deduplicate(raw_events: DataFrame) -> DataFrame:
    """Keep the first report per vehicle and raw timestamp string, and count its copies.

    ``conflicting`` is true if the duplicates differ in any field. Reports with a null vehicle ID or
    timestamp cannot be matched and are never merged.

    Most reports are unique, so map-side aggregation would only widen the shuffled rows. Instead, they
    are repartitioned by vehicle and hour, which groups similar rows that compress well. Only hot
    keys that would overload a task, such as a stuck tracker's, are aggregated before the shuffle.
    """
    fallback_key = when(~all_not_null(*_REPORT_KEY), col("event_id"))
    # Duplicates share a timestamp string, so any prefix co-locates them, even if it is not a valid hour.
    hour_prefix = substring("timestamp", 1, len("YYYY-MM-DDThh"))
    partition_key = xxhash64("vehicle_id", hour_prefix, fallback_key)
    events = raw_events.withColumn("stretch", partition_key)
    is_hot_key = Sequences.of(events, ["stretch"], ["event_id"]).is_hot

    regular_events = (
        events.filter(~is_hot_key).drop("stretch").repartition(partition_key)
    )
    skewed_events = events.filter(is_hot_key)
    return _first_reports(regular_events, partition_key, fallback_key).unionByName(
        _first_reports(skewed_events, fallback_key)
    )


def _first_reports(events: DataFrame, *extra_keys: Column) -> DataFrame:
    value_fields = [name for name in EVENT_FIELDS if name not in _REPORT_KEY]
    value_struct = struct(*value_fields)
    groups = events.groupBy(*extra_keys, *_REPORT_KEY).agg(
        F.min("event_id").alias("event_id"),
        min_by(value_struct, "event_id").alias("first"),
        count("*").alias("copies"),
        (F.min(value_struct) != F.max(value_struct)).alias("conflicting"),
    )
    deduplicated = groups.withColumns(
        {name: col("first")[name] for name in value_fields}
    )
    return deduplicated.select("event_id", *EVENT_FIELDS, "copies", "conflicting")


def spelling_variants(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find string values that differ from a more frequent one only in case, padding or Unicode form.

    Metrics compare strings exactly, so each variant splits a vehicle's or driver's aggregates. The
    result is a lookup table for correcting each variant to its canonical spelling, ``usual``.
    """
    spellings = (
        df.unpivot([], list(fields), "field_name", "spelling")
        .filter(trim("spelling") != "")
        .groupBy("field_name", "spelling")
        .agg(count("*").alias("events"))
    )
    spellings = materialize(spellings, "spellings")
    normalised = spellings.withColumn("folded", collate(trim("spelling"), "UNICODE_CI"))
    most_frequent = F.min(struct(-col("events"), "spelling"))["spelling"]
    canonical_spellings = (
        normalised.groupBy("field_name", "folded")
        .agg(most_frequent.alias("usual"), F.max("events").alias("usual_events"))
        .filter(count("*") > 1)
    )
    return (
        normalised.join(
            materialize(canonical_spellings, "usual-spellings"),
            ["field_name", "folded"],
        )
        .filter(col("spelling") != col("usual"))
        .drop("folded")
    )


def payload_profile(messages: DataFrame, declared_fields: Collection[str]) -> DataFrame:
    """Profile top-level JSON keys and their types, with the share of objects containing each pair.

    Type inference is slow, so messages are grouped by JSON outline and each outline is parsed once.
    """
    outlines = messages.groupBy(json_outline("value").alias("value")).count()
    parsed = with_payload(outlines, MapType(StringType(), VariantType()))
    typed_keys = transform(
        map_entries("payload"),
        lambda entry: struct(
            entry["key"].alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    # Append a null sentinel per object so the same aggregation also yields the total object count.
    entries = array_append(array_distinct(typed_keys), lit(None))
    counts = (
        parsed.filter(all_not_null("payload"))
        .select("count", inline(entries))
        .groupBy("field_name", "json_type")
        .agg(F.sum("count").alias("messages"))
    )
    counts = materialize(counts, "field-counts")
    object_count = counts.agg(F.max("messages")).scalar()
    return counts.filter(all_not_null("field_name")).withColumns(
        {
            "share": col("messages") / object_count,
            "declared": col("field_name").isin(list(declared_fields)),
        }
    )


def ingest_lag(
    messages: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Summarise the lag from event time to Kafka arrival per arrival hour, with exact percentiles."""
    lags = with_valid_event_time(decode_events(messages, ["timestamp"])).select(
        times.floor_time("kafka_time", times.HOUR).alias("arrival_hour"),
        times.seconds_between("event_time", "kafka_time").alias("lag"),
    )
    counts = {
        "messages": count("*"),
        "early_messages": count_if(col("lag") < 0),
        "late_messages": count_if(col("lag") > late_threshold.total_seconds()),
    }
    percentiles = {"median_lag_seconds": 50, "p95_lag_seconds": 95}
    measures = counts | {"max_lag_seconds": F.max("lag")}
    hourly_stats = aggregate_with_percentiles(
        lags, ["arrival_hour"], measures, "lag", percentiles
    )
    return hourly_stats.select("arrival_hour", *counts, *percentiles, "max_lag_seconds")


def clock_offsets(
    messages: DataFrame, tolerance: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """Estimate clock skew between tracker and broker per vehicle and UTC arrival date.

    Network latency affects some messages, whereas clock skew affects most. ``clock`` is therefore
    classified as 'ahead', 'behind' or 'right' using the median of event time minus arrival time.
    """
    events = with_valid_event_time(decode_events(messages, ["vehicle_id", "timestamp"]))
    offsets = events.filter(all_not_null("vehicle_id")).select(
        "vehicle_id",
        times.utc_date("kafka_time").alias("arrival_date"),
        times.seconds_between("kafka_time", "event_time").alias("offset"),
    )
    tolerance_seconds = tolerance.total_seconds()
    measures = {
        "messages": count("*"),
        "postdated_messages": count_if(col("offset") > tolerance_seconds),
        "stale_messages": count_if(col("offset") < -tolerance_seconds),
    }
    daily_stats = aggregate_with_percentiles(
        offsets,
        ["vehicle_id", "arrival_date"],
        measures,
        "offset",
        {"median_offset_seconds": 50},
    )
    median = col("median_offset_seconds")
    clock_status = (
        when(median > tolerance_seconds, "ahead")
        .when(median < -tolerance_seconds, "behind")
        .otherwise("right")
    )
    return daily_stats.withColumn("clock", clock_status)


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the captured messages of each Kafka partition."""
    with_previous = (
        Sequences.of(messages, ["kafka_partition"], ["kafka_offset"])
        .neighbours(previous=["kafka_offset", "kafka_time"])
        .rows
    )
    first_missing = col("prev_kafka_offset") + 1
    last_missing = col("kafka_offset") - 1
    return with_previous.filter(first_missing <= last_missing).select(
        "kafka_partition",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("missing_messages"),
        col("prev_kafka_time").alias("time_before"),
        col("kafka_time").alias("time_after"),
    )


def reconcile_sinks(feed_messages: DataFrame, tracking_rows: DataFrame) -> DataFrame:
    """Return events whose row counts differ between the dashboard feed and the tracking table."""
    sinks = {
        "published": decode_events(feed_messages, EVENT_KEY_FIELDS, objects_only=True),
        "stored": tracking_rows,
    }
    combined = union_sections(sinks, "sink")
    counts = combined.groupBy(*EVENT_KEY_FIELDS).agg(
        *(count_if(col("sink") == name).alias(name) for name in sinks)
    )
    published = col("published")
    stored = col("stored")
    mismatch_type = (
        when(stored == 0, "not_stored")
        .when(published == 0, "not_published")
        .when(stored > published, "stored_more")
        .otherwise("published_more")
    )
    return counts.filter(published != stored).withColumn("finding", mismatch_type)
