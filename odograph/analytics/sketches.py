"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from odograph.functions import speeds, times
from odograph.functions.columns import all_not_null, alias_columns
from odograph.operators.partitions import (
    MERGE_SALT_COLUMN,
    TASKS_PER_SALT,
    coalesce_for_sketching,
    with_merge_salt,
)

# HyperLogLog with 2 ** 14 buckets: at most 16 KB, with a standard error of 0.8 %.
DISTINCT_PRECISION = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500
# This many counters keeps the frequency estimation error below 0.05 % of the total row count.
MAX_TRACKED_ITEMS = 6_000

_DISTINCT_ID_COLUMNS = {"vehicles": "vehicle_id", "deliveries": "delivery_id"}


def distinct_sketch(column: str) -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of the column's non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(
        when(all_not_null(column), xxhash64(column)), DISTINCT_PRECISION
    )


def daily_sketches(
    timed_events: DataFrame, tasks_per_lane: int = TASKS_PER_SALT
) -> DataFrame:
    """Compute the event count and HyperLogLog sketches of vehicle and delivery IDs per UTC date."""
    sketches = {
        name: distinct_sketch(column) for name, column in _DISTINCT_ID_COLUMNS.items()
    }
    merged_sketches = {name: hll_union_agg(name) for name in sketches}
    return (
        with_merge_salt(timed_events, tasks_per_lane)
        .groupBy(times.utc_date("event_time").alias("event_date"), MERGE_SALT_COLUMN)
        .agg(count("*").alias("events"), *alias_columns(sketches))
        .groupBy("event_date")
        .agg(F.sum("events").alias("events"), *alias_columns(merged_sketches))
    )


def rolling_distinct_counts(daily_summaries: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct vehicles and deliveries using only the daily sketches."""
    is_last_day = col("week_end") == col("event_date")
    measures = {"events": F.max(when(is_last_day, col("events")))}
    for name in _DISTINCT_ID_COLUMNS:
        measures[f"{name}_1d"] = F.max(when(is_last_day, hll_sketch_estimate(name)))
    for name in _DISTINCT_ID_COLUMNS:
        measures[f"{name}_7d"] = hll_sketch_estimate(hll_union_agg(name))
    return (
        daily_summaries.withColumn(
            "week_end", explode(times.week_dates_from("event_date"))
        )
        .groupBy("week_end")
        .agg(*alias_columns(measures))
        .filter(all_not_null("events"))
        .withColumnRenamed("week_end", "event_date")
    )


def speed_quantiles(
    timed_events: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the median and upper percentiles of speed and ETA per status and UTC hour of day."""
    percentiles_by_column = {"speed": (50, 90, 99), "eta": (50, 90)}
    quantile_arrays = {
        name: percentile_approx(
            name, [percentile / 100 for percentile in percentiles], accuracy
        )
        for name, percentiles in percentiles_by_column.items()
    }
    estimates = {
        f"{name}_p{percentile}": quantile_arrays[name][index]
        for name, percentiles in percentiles_by_column.items()
        for index, percentile in enumerate(percentiles)
    }
    return (
        coalesce_for_sketching(timed_events)
        .withColumn("eta", speeds.eta_minutes())
        .groupBy("status", times.utc_hour("event_time").alias("hour_of_day"))
        .agg(count("*").alias("events"), *alias_columns(estimates))
    )


def frequent_values(
    df: DataFrame,
    fields: Sequence[str],
    min_share: float = 0.01,
    tasks_per_lane: int = TASKS_PER_SALT,
) -> DataFrame:
    """Find values of string fields that occur in more than ``min_share`` of all rows.

    Builds one frequent-items sketch per field in a single pass. The threshold is lowered to 75 % of
    ``min_share`` so that estimation error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    k = lit(min(int(1 / threshold) + 1, MAX_TRACKED_ITEMS))
    max_tracked = lit(MAX_TRACKED_ITEMS)
    sketches = {
        name: call_function("approx_top_k_accumulate", name, max_tracked)
        for name in fields
    }
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    top_k = call_function("approx_top_k_estimate", merged_sketch, k)
    candidates = (
        with_merge_salt(df, tasks_per_lane)
        .groupBy(MERGE_SALT_COLUMN)
        .agg(count("*").alias("events"), *alias_columns(sketches))
        .unpivot("events", list(fields), "field_name", "sketch")
        .groupBy("field_name")
        .agg(F.sum("events").alias("total_events"), top_k.alias("top"))
        .select(
            "field_name",
            inline("top").alias("field_value", "approx_events"),
            "total_events",
        )
    )
    is_frequent = col("approx_events") >= threshold * col("total_events")
    return candidates.filter(all_not_null("field_value") & is_frequent)
