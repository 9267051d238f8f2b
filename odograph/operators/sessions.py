"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag

from odograph.functions import times


def sessions(timed_events: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Return each key's sessions with their ``start_time``, ``end_time`` and ``events`` count.

    Events in the same time bucket of width ``gap`` always share a session. Pre-aggregating them
    reduces each key to one row per bucket, regardless of its event count.
    """
    buckets = timed_events.groupBy(
        *keys, times.time_bucket_index("event_time", gap)
    ).agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        count("*").alias("events"),
    )
    return merge_sessions(buckets, keys, gap)


def merge_sessions(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Merge a key's sessions that are at most ``gap`` apart, computing any extra ``aggregates``."""
    window = Window.partitionBy(*keys).orderBy("start_time")
    inactivity_micros = times.micros_between(lag("end_time").over(window), "start_time")
    return (
        partial_sessions.withColumn(
            "follows_silence", inactivity_micros > times.to_micros(gap)
        )
        .withColumn("session_no", count_if("follows_silence").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("events").alias("events"),
            *aggregates,
        )
        .drop("session_no")
    )
