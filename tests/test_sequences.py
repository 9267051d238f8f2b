"""Test that sliced windows match standard windows and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from odograph.operators.sequences import Sequences, count_of, max_of, min_of, sum_of
from tests.support import assert_same_rows, at, make_df, settings

ORDER_VALUES_BY_TYPE = {
    "timestamp": [None, at(-6e10), at(-2e9), at(0), at(0.000001), at(60), at(2e11)],
    "string": [None, "", " ", 'a"b', "a\nb", "a\\", "\uff21", "\U0001f69a"],
    "double": [
        None,
        float("-inf"),
        -0.1,
        0.0,
        5e-324,
        0.1 + 0.2,
        float("inf"),
        float("nan"),
    ],
}


@pytest.fixture(params=list(ORDER_VALUES_BY_TYPE))
def table(spark, request, tiny_slices):
    """Return a DataFrame with hot keys (including null) and many ties in the sort column."""
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 20 + [""] * 10 + [f"cold {n}" for n in range(30)]
    data = [
        (
            n,
            rng.choice(keys),
            rng.choice(ORDER_VALUES_BY_TYPE[request.param]),
            rng.choice([None, n]),
        )
        for n in rng.sample(range(600), 600)
    ]
    return make_df(
        spark, data, f"id bigint, key string, place {request.param}, x bigint"
    )


def reference_window():
    return Window.partitionBy("key").orderBy("place", "id")


def make_sliced_sequences(df):
    sequences = Sequences.of(df, ["key"], ["place", "id"])
    assert sequences.is_sliced
    return sequences


def test_neighbours_match_lag_and_lead(table):
    expected = {}
    for offset, suffix in enumerate(["", "2", "3", "4"], start=1):
        expected[f"prev{suffix}_id"] = lag("id", offset).over(reference_window())
        expected[f"next{suffix}_x"] = lead("x", offset).over(reference_window())
    result = make_sliced_sequences(table).neighbours(
        previous=["id"], following=["x"], reach=4
    )
    assert_same_rows(result.rows, table.withColumns(expected))


def test_running_aggregates(table):
    result = (
        make_sliced_sequences(table)
        .so_far(total=sum_of("x"), n=count_of())
        .before(most=max_of("x"))
    )
    expected = {
        "total": F.sum("x").over(reference_window()),
        "n": F.count("*").over(reference_window()),
        "most": F.max("x").over(
            reference_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    assert_same_rows(result.rows, table.withColumns(expected))


def test_aggregates_over_following_rows_and_entire_partitions(table):
    result = (
        make_sliced_sequences(table).after(least=min_of("x")).overall(total=sum_of("x"))
    )
    expected = {
        "least": F.min("x").over(
            reference_window().rowsBetween(1, Window.unboundedFollowing)
        ),
        "total": F.sum("x").over(Window.partitionBy("key")),
    }
    assert_same_rows(result.rows, table.withColumns(expected))


def test_runs_are_numbered_across_slices(table):
    is_increase = col("x") > col("prev_x")
    result = (
        make_sliced_sequences(table)
        .neighbours(previous=["x"])
        .so_far(run=count_of(is_increase))
    )
    lagged_df = table.withColumn("prev_x", lag("x").over(reference_window()))
    assert_same_rows(
        result.rows,
        lagged_df.withColumn("run", count_if(is_increase).over(reference_window())),
    )


def test_runs_are_aggregated_across_slices(table):
    is_run_start = col("x") % 20 == 0
    result = make_sliced_sequences(table).runs(
        is_run_start, total=sum_of("x"), least=min_of("id")
    )
    numbered_df = table.withColumn(
        "run_no", count_if(is_run_start).over(reference_window())
    )
    aggregations = (F.sum("x").alias("total"), F.min("id").alias("least"))
    assert_same_rows(result, numbered_df.groupBy("key", "run_no").agg(*aggregations))


def test_evenly_distributed_keys_use_a_standard_window(spark):
    uniform_df = spark.range(400_000).withColumn("key", col("id") % 100)
    assert not Sequences.of(uniform_df, ["key"], ["id"]).is_sliced


def test_hot_key_with_tied_sort_values_is_distributed_across_tasks(spark):
    key = when(col("id") % 2 == 0, col("id"))
    skewed_df = spark.range(1_000_000).withColumns({"key": key, "place": lit(0)})
    lagged_df = (
        Sequences.of(skewed_df, ["key"], ["place", "id"])
        .neighbours(previous=["id"])
        .rows
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            lagged_df.groupBy(spark_partition_id()).agg(F.count("prev_id")).collect()
        )
    assert sum(count for _, count in partition_counts) == 499_999
    assert max(count for _, count in partition_counts) < 250_000


def test_neighbours_rejects_offset_above_limit(spark):
    with pytest.raises(ValueError, match="reach"):
        Sequences.of(spark.range(1), ["id"], ["id"]).neighbours(
            previous=["id"], reach=5
        )
