"""Exact percentiles for groups that may be too large for a single task.

Spark's built-in exact percentile holds all values of a group in one task's memory. Here a sketch
first gives lower and upper bounds for each percentile. Clamping values to those bounds leaves the
percentile unchanged, so a second pass only has to count and sort the few values between them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from odograph.functions.columns import alias_columns
from odograph.operators.partitions import coalesce_for_sketching
from odograph.operators.sequences import Sequences, sum_of
from odograph.storage import materialize

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY; the bounds allow three times that.
SKETCH_ACCURACY = 1000


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    value_col: str,
    percentiles: Mapping[str, int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row per group, with ``aggregates`` and the named ``percentiles`` of ``value_col``.

    Uses the nearest-rank method: the value at 1-based rank ceil(percent / 100 * n). ``value_col``
    must be non-null. ``df`` is materialized for the two passes, so select only the columns needed.
    """
    # Wrapping the keys in a struct makes the join null-safe.
    group_key = struct(*keys).alias("group")
    df = materialize(df, "values").select("*", group_key)
    bounds = array(
        *(
            _estimate_percentile_bounds(value_col, percent, accuracy)
            for percent in set(percentiles.values())
        )
    )
    groups = (
        coalesce_for_sketching(df)
        .groupBy(*keys)
        .agg(*alias_columns(aggregates), bounds.alias("brackets"))
    )
    groups = materialize(groups, "brackets").select("*", group_key)

    clamped = least(greatest(value_col, "low"), "high").alias("candidate")
    candidates = (
        df.join(groups.select("group", inline("brackets")), "group")
        .groupBy(*keys, "percent", "place", clamped)
        .count()
    )
    at_or_above_rank = (
        Sequences.of(
            materialize(candidates, "candidates"), [*keys, "percent"], ["candidate"]
        )
        .so_far(last_place=sum_of("count"))
        .rows.filter(col("last_place") >= col("place"))
    )
    percentile_exprs = {
        name: F.min(when(col("percent") == percent, col("candidate")))
        for name, percent in percentiles.items()
    }
    percentile_values = at_or_above_rank.groupBy(group_key).agg(
        *alias_columns(percentile_exprs)
    )
    return groups.join(percentile_values, "group").select(
        *keys, *aggregates, *percentiles
    )


def _estimate_percentile_bounds(value_col: str, percent: int, accuracy: int) -> Column:
    """Build an aggregate of a percentile's rank (``place``) and its ``low`` and ``high`` bounds."""
    margin = 3 / accuracy
    fractions = [max(percent / 100 - margin, 0.0), min(percent / 100 + margin, 1.0)]
    bounds = percentile_approx(value_col, fractions, accuracy)
    rank = call_function("div", count("*") * percent + 99, lit(100))
    fields = {
        "percent": lit(percent),
        "place": rank,
        "low": bounds[0],
        "high": bounds[1],
    }
    return struct(*alias_columns(fields))
