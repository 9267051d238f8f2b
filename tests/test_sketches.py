"""Tests for two-level sketch merging on inputs with many partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, when

from odograph.analytics.sketches import (
    daily_sketches,
    frequent_values,
    rolling_distinct_counts,
)
from tests.support import records, rows

EVENT_COUNT = 30_000


@pytest.fixture
def events(spark):
    """Return one day of events: a third from one vehicle and the rest from 2,000 others."""
    row_id = col("id")
    return spark.range(EVENT_COUNT, numPartitions=48).select(
        timestamp_seconds(row_id).alias("event_time"),
        when(row_id % 3 == 0, "hot")
        .otherwise(F.hex(row_id % 3000))
        .alias("vehicle_id"),
        F.hex(row_id).alias("delivery_id"),
    )


def test_ids_in_multiple_partial_sketches_are_counted_once(events):
    (daily_counts,) = records(
        rolling_distinct_counts(daily_sketches(events, tasks_per_lane=5))
    )
    assert daily_counts["events"] == EVENT_COUNT
    assert (
        daily_counts["vehicles_1d"],
        daily_counts["deliveries_1d"],
    ) == pytest.approx((2001, EVENT_COUNT), rel=0.05)


def test_heavy_hitter_is_counted_across_partial_sketches(events):
    actual = rows(
        frequent_values(events, ["vehicle_id", "delivery_id"], tasks_per_lane=5)
    )
    assert actual == [
        (
            "vehicle_id",
            "hot",
            pytest.approx(EVENT_COUNT / 3, abs=EVENT_COUNT / 1000),
            EVENT_COUNT,
        )
    ]


def test_scan_partitions_are_not_coalesced(events, capsys):
    daily_sketches(events).explain()
    frequent_values(events, ["vehicle_id"]).explain()
    assert "Coalesce" not in capsys.readouterr().out
