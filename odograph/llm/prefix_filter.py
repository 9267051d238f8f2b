"""Generate set similarity join candidates without false negatives or enumerating whole groups.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
Each set is sorted by ascending item frequency. The overlap of two sets is bounded by the number of
items remaining in each at their first shared item, so similar sets must share a prefix item.
Boilerplate sorts last, so documents that share only boilerplate are never paired.

Variants of one text that fall just below the similarity threshold do pass the prefix filter. They
are pruned inside the join using a parity bitmap of each set (Sandes, Teodoro and Melo, "Bitmap
filter", 2020).
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    row_number,
    struct,
    when,
    xxhash64,
)

from odograph.operators.buckets import join_across_owners
from odograph.storage import Workspace

_PARITY_WORDS = 32
# A component with at least this many documents for a token is matched as a group before its members.
_LARGE_COMPONENT_THRESHOLD = 32
_LANE_ROWS = 2048


def parities(items: np.ndarray) -> np.ndarray:
    """Return a parity bitmap of hashes. Sets differ in at least as many items as bitmap bits."""
    num_bits = 64 * _PARITY_WORDS
    return np.packbits(
        np.bincount(items.view(np.int64) % num_bits, minlength=num_bits) % 2
    ).view(np.int64)


def build_prefix_index(
    sets: DataFrame, threshold_pct: int, workspace: Workspace
) -> DataFrame:
    """Index the prefix items of ``sets`` (``doc_id``, ``scope``, ``items``) shared within a scope.

    Returns ``doc_id``, ``token`` (a hash of scope and item), the set's ``size``, and ``reach``: the
    maximum size of a set that can be ``threshold_pct`` percent similar to it if this is their first
    shared item.
    """
    items = sets.select(
        "doc_id",
        "scope",
        F.size("items").cast("long").alias("size"),
        explode("items").alias("x"),
    ).select("doc_id", "size", xxhash64("scope", "x").alias("token"))
    shared_tokens = workspace.store(
        items.groupBy("token").count().filter("count > 1"), "shared-items"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "token")
    remaining = col("remaining")
    size = col("size")
    max_match_size = floor(remaining * (100 + threshold_pct) / threshold_pct) - size
    return (
        items.join(shared_tokens, "token")
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .filter(100 * remaining >= threshold_pct * size)
        .select("doc_id", "token", "size", max_match_size.alias("reach"))
    )


def find_likely_pairs(prefix_index: DataFrame, workspace: Workspace) -> DataFrame:
    """Return pairs ``a``, ``b`` linking each token's representative to other components' documents.

    ``prefix_index`` is the output of :func:`build_prefix_index` plus each document's ``component``.
    There is at most one pair per entry, yet the pairs connect a cluster of mutually similar
    documents.
    """
    slack = col("reach") - col("size")
    best_entry = F.max(
        struct(slack.alias("slack"), "doc_id", "component", "size", "reach")
    )
    representatives = (
        prefix_index.filter(slack >= 0)
        .groupBy("token")
        .agg(best_entry.alias("resident"))
    )
    matched = prefix_index.alias("visitor").join(
        workspace.store(representatives, "leaders"), "token"
    )
    is_cross_component = col("visitor.component") != col("resident.component")
    return _select_distinct_pairs(
        matched.filter(is_cross_component & _passes_size_filter())
    )


def find_remaining_pairs(
    prefix_index: DataFrame, sets: DataFrame, threshold_pct: int, workspace: Workspace
) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` covering all similar documents in different components.

    For each token, a large component gets its own bucket, which its members do not probe, and small
    components share one bucket. ``sets`` provides the :func:`parities` of each ``doc_id``.
    """
    # The smaller set of a similar pair has a size bound (reach) of at least its own size.
    indexable = prefix_index.filter(col("reach") >= col("size"))
    component_sizes = indexable.groupBy("token", "component").count()
    large_components = workspace.store(
        component_sizes.filter(col("count") >= _LARGE_COMPONENT_THRESHOLD),
        "large-components",
    )
    bucket = xxhash64("token", when(col("count").isNotNull(), col("component")))
    bucketed = indexable.join(
        large_components, ["token", "component"], "left"
    ).withColumn("bucket", bucket)
    bucketed = workspace.store(bucketed.drop("count"), "housed")

    bounds = struct(
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "component"
        ),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    ).alias("resident")
    buckets = workspace.store(
        bucketed.groupBy("token", "bucket").agg(bounds), "buckets"
    )
    is_cross_component = ~col("visitor.component").eqNullSafe(col("resident.component"))
    candidates = (
        prefix_index.alias("visitor")
        .join(buckets, "token")
        .filter(is_cross_component & _passes_size_filter())
    )
    bitmaps = sets.select("doc_id", "parities")
    probe_side = workspace.store(
        candidates.drop("resident").join(bitmaps, "doc_id"), "visitors"
    )
    probed_entries = bucketed.join(
        workspace.store(probe_side.select("bucket").distinct(), "visited"), "bucket"
    )
    build_side = workspace.store(probed_entries.join(bitmaps, "doc_id"), "residents")

    matched = join_across_owners(
        build_side, probe_side, ["bucket"], "component", _LANE_ROWS
    )
    return _select_distinct_pairs(
        matched.filter(_passes_size_filter() & _passes_parity_filter(threshold_pct))
    )


def _passes_size_filter() -> Column:
    return expr("visitor.size <= resident.reach AND resident.size <= visitor.reach")


def _passes_parity_filter(threshold_pct: int) -> Column:
    probe_bits = col("visitor.parities")
    build_bits = col("resident.parities")
    hamming_distance = sum(
        bit_count(probe_bits[i].bitwiseXOR(build_bits[i])) for i in range(_PARITY_WORDS)
    )
    total_size = col("visitor.size") + col("resident.size")
    return hamming_distance * (100 + threshold_pct) <= total_size * (
        100 - threshold_pct
    )


def _select_distinct_pairs(matched: DataFrame) -> DataFrame:
    id_columns = ("visitor.doc_id", "resident.doc_id")
    return matched.select(
        least(*id_columns).alias("a"), greatest(*id_columns).alias("b")
    ).distinct()
