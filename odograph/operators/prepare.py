"""Event cleaning and enrichment. All steps support batch and streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, dayofweek, lit

from odograph.functions import speeds, times
from odograph.functions.columns import prevent_inlining, is_finite, alias_columns
from odograph.functions.geo import is_on_globe
from odograph.schema import GPS_UPDATE, MEASUREMENT_FIELDS, TRACKING_SCHEMA

# Maximum allowed clock skew of a tracker ahead of the broker.
CLOCK_TOLERANCE = timedelta(minutes=5)


def has_coordinates() -> Column:
    return is_finite("latitude") & is_finite("longitude")


def has_valid_speed() -> Column:
    return is_finite("speed") & (col("speed") >= 0)


def is_usable() -> Column:
    """Return whether an event passes the :func:`clean` filters. Never null."""
    return has_coordinates() & has_valid_speed()


def drop_bad_coordinates(events: DataFrame) -> DataFrame:
    """Keep events whose latitude and longitude are finite. Their range is not checked."""
    return events.filter(has_coordinates())


def drop_bad_speeds(events: DataFrame) -> DataFrame:
    """Keep events with a finite, non-negative speed."""
    return events.filter(has_valid_speed())


def clean(events: DataFrame) -> DataFrame:
    """Drop events with unusable coordinates or speed. Does not deduplicate or modify strings."""
    return drop_bad_speeds(drop_bad_coordinates(events))


def enrich(
    events: DataFrame, distance_km: float = speeds.DEFAULT_DISTANCE_KM
) -> DataFrame:
    """Add the delay flag, delay label, ETA and data type columns.

    Coordinates and speed are cast to double regardless of their input numeric type.
    """
    typed = events.withColumns(
        {name: col(name).cast("double") for name in MEASUREMENT_FIELDS}
    )
    return typed.withColumns(
        {
            "delay_flag": speeds.is_delayed(),
            "delay_label": speeds.delay_label(speeds.is_delayed()),
            "eta_minutes": speeds.eta_minutes(distance_km=distance_km),
            "data_type": lit(GPS_UPDATE),
        }
    )


def with_valid_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop events whose timestamp cannot be parsed."""
    parsed = events.withColumn(
        "event_time", prevent_inlining(times.parse_event_time("timestamp"))
    )
    return parsed.filter(col("event_time").isNotNull())


def filter_valid_positions(events: DataFrame) -> DataFrame:
    """Keep events whose latitude and longitude are within the valid ranges."""
    return events.filter(is_on_globe())


def drop_future_events(
    events: DataFrame, tolerance: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """Keep events whose ``event_time`` is at most ``tolerance`` after their ``kafka_time``.

    Otherwise a single clock running a year ahead would make all subsequent events appear late.
    """
    return events.filter(
        times.micros_between("kafka_time", "event_time") <= times.to_micros(tolerance)
    )


def with_time_parts(events: DataFrame) -> DataFrame:
    """Add the event time and its UTC hour, day of week (Sunday is 1), date string and minute.

    All are null if the timestamp cannot be parsed.
    """
    date = times.utc_date("event_time")
    return events.withColumn(
        "event_time", times.parse_event_time("timestamp")
    ).withColumns(
        {
            "hour_of_day": times.utc_hour("event_time"),
            "day_of_week": dayofweek(date),
            "event_date": date.cast("string"),
            "event_minute": times.floor_time("event_time", times.MINUTE),
        }
    )


def select_tracking_columns(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ten columns of the tracking schema, followed by ``extra_cols``.

    Columns missing from ``events`` are filled with null. A missing or null delay flag is false.
    """
    input_columns = {name: col(name) for name in events.columns}
    columns = {
        field.name: input_columns.get(field.name, lit(None)).cast(field.dataType)
        for field in TRACKING_SCHEMA
    }
    columns["delay_flag"] = coalesce(columns["delay_flag"], lit(False))
    return events.select(*alias_columns(columns), *extra_cols)
