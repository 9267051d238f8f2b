"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each pass
hashes every node with a new seed and merges it into the known connected node with the lowest hash.
This removes a constant fraction of the nodes regardless of topology, so even a long chain needs few
passes, each on a smaller graph.

A node's merge candidates always include its neighbours. As a map-side combine, each task first
computes the components of its local edges, which adds more distant candidates and eliminates most
passes. Edges are partitioned by both endpoints so that high-degree nodes do not cause skew.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from odograph.storage import materialize, workspace

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task processes at a time, which bounds its memory usage.
EDGE_BATCH_SIZE = 1_000_000


def with_components(
    nodes: DataFrame,
    node_column: str,
    edges: DataFrame,
    edges_at_once: int = EDGE_BATCH_SIZE,
) -> DataFrame:
    """Add ``component`` to ``nodes``, labelling each connected component with one member's id.

    ``edges`` has the columns ``a`` and ``b``, which hold ids from ``node_column``. Edge direction,
    duplicate edges and self-loops do not affect the result.
    """
    labels = compute_component_labels(edges, edges_at_once)
    return relabel_nodes(
        nodes.withColumn("component", col(node_column)), "component", labels
    )


def compute_component_labels(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each non-isolated ``source`` node to its component label, ``target``."""
    with workspace(edges.sparkSession, "components") as tables:
        mappings = []
        edges = tables.store(_normalise_edges(edges), "edges")
        while True:
            num_partitions = max(1, math.ceil(edges.count() / edges_at_once))
            labels = _choose_merge_targets(
                edges.coalesce(num_partitions), len(mappings), edges_at_once
            )
            if num_partitions == 1:
                break
            mapping = tables.store(labels, "merges")
            contracted_edges = relabel_nodes(
                relabel_nodes(edges, "a", mapping), "b", mapping
            )
            edges = tables.replace(edges, _normalise_edges(contracted_edges), "edges")
            mappings.append(mapping)
        # Compose the mappings in reverse order so that each larger table is joined only once.
        for mapping in reversed(mappings):
            labels = relabel_nodes(mapping, "target", labels)
        return materialize(labels, "components")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    """Map each ``source`` node to the ``target`` node that it merges into."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_at_once:
                yield _propose_merge_targets(chunk)
                chunk = []
        if chunk:
            yield _propose_merge_targets(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"{endpoint}_draw": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = hashed_edges.mapInArrow(
        process_partition, f"source {node_type}, target {node_type}, draw bigint"
    )
    best_candidate = F.min(struct("draw", "target"))
    return candidates.groupBy("source").agg(best_candidate["target"].alias("target"))


def _propose_merge_targets(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the lowest-hash node connected to it within this chunk of edges."""
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in chunk]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(nodes), dtype=np.int64)
    hashes[node_indices] = np.concatenate(
        [batch[f"{endpoint}_draw"] for endpoint in "ab" for batch in chunk]
    )

    hash_order = np.argsort(hashes)
    rank = np.argsort(hash_order)
    target_indices = hash_order[
        _find_min_connected_nodes(*np.split(rank[node_indices], 2), len(nodes))[rank]
    ]
    return pa.record_batch(
        {
            "source": nodes,
            "target": nodes.take(target_indices),
            "draw": hashes[target_indices],
        }
    )


def _find_min_connected_nodes(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest zero-based index in each node's component, using vectorised union-find."""
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their ``mapping`` targets; unmapped ids are unchanged."""
    lookup = mapping.select(
        col("source").alias(column), col("target").alias("_renamed")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_renamed", column)).select(*df.columns)
