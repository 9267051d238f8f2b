"""General helpers for writing column expressions."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, rint, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Return the columns, each aliased to its key."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true if all columns are non-null."""
    return all_of(as_column(col).isNotNull() for col in cols)


def is_finite(number: ColumnOrName) -> Column:
    """Return true unless the number is null, NaN or infinite. The result is never null.

    Spark orders NaN above infinity, so two comparisons suffice and both push down to Parquet.
    """
    number = as_column(number)
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def round_half_up(number: Column, decimals: int) -> Column:
    """Round like Spark's ``round``, with a fast path for per-row use.

    Spark rounds via a decimal string conversion, which is slow and only matters near a midpoint.
    """
    scaled = number * 10**decimals
    use_fast_path = (F.abs(scaled - rint(scaled)) < 0.499) & scaled.between(0, 1e12)
    return when(use_fast_path, rint(scaled) / 10**decimals).otherwise(
        F.round(number, decimals)
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equality condition on join keys that have the same name on both sides."""
    return all_of(
        F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
        for key in join_keys
    )


def prevent_inlining(expression: Column) -> Column:
    """Wrap ``expression`` so that downstream filters reuse its result instead of recomputing it.

    The optimizer inlines a column's definition into every filter that references it, which would
    parse a message once per predicate. It cannot inline through a generator.
    """
    return explode(array(expression))
