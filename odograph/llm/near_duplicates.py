"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Compute a sketch of each document and assign it to one LSH bucket per band.
2. Compare each bucket member with the bucket's representative (its smallest id) on their full
   shingle sets. The number of comparisons is linear in the bucket size, and they resolve a group of
   duplicates or close variants of any size.
3. Documents connected through buckets form a candidate cluster (``scope``). If a cluster still has
   multiple components, two members may be similar to each other but not to a representative. An
   exact prefix filter finds those pairs, and they are verified in the same way.

Bucket sizes are not capped. A similar pair can be missed only if its sketches share no band: by
default, once in 100,000 pairs exactly at the threshold, and far less often above it.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct

from odograph.llm.blocks import to_utf8_bytes, map_blocks
from odograph.llm.documents import broadcast_if_small, select_texts
from odograph.llm.prefix_filter import (
    find_likely_pairs,
    parities,
    build_prefix_index,
    find_remaining_pairs,
)
from odograph.llm.similarity_sketch import Banding, hash_shingles, get_shingles
from odograph.operators.components import compute_component_labels, relabel_nodes
from odograph.storage import Workspace, materialize, workspace

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    banding: Banding | None = None,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words after ASCII lowercasing; a shorter text is one
    shingle. Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Texts are compared in full. A text that is null or has no words matches nothing. A row with a
    null id also matches nothing and is kept. Rows that share an id count as one document and get
    the same component. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    docs = select_texts(docs)
    banding = banding or Banding.for_similarity(percent / 100)
    with workspace(docs.sparkSession, "near-duplicates") as tables:
        sketches = tables.store(
            _compute_sketches(docs, shingle_words, banding), "sketches"
        )
        pairs = tables.store(_generate_bucket_pairs(sketches, tables), "pairs")
        labels = _compute_verified_components(
            docs, pairs, shingle_words, percent, tables
        )

        min_ids = labels.groupBy("target").agg(F.min("source").alias("least"))
        min_id_labels = labels.join(tables.store(min_ids, "least"), "target").select(
            "source", col("least").alias("target")
        )
        singletons = sketches.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        is_kept = col("doc_id").eqNullSafe(col("component_id"))
        marked = relabel_nodes(singletons, "component_id", min_id_labels).withColumn(
            "kept", is_kept
        )
        return materialize(marked, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` keeps, with all columns unchanged."""
    duplicates = mark_near_duplicates(docs, shingle_words, percent).filter(~col("kept"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    return rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    ).select("row.*")


def _compute_sketches(
    docs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> dict:
        shingle_sets = [
            hash_shingles(text, shingle_words) for text in to_utf8_bytes(block["text"])
        ]
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        bucket_keys = banding.buckets(
            [hashes for hashes in shingle_sets if len(hashes)]
        )
        offsets = np.concatenate([[0], np.cumsum(sizes > 0) * banding.bands])
        buckets = pa.ListArray.from_arrays(offsets, bucket_keys.ravel())
        return {"doc_id": block["doc_id"], "n_shingles": sizes, "buckets": buckets}

    return map_blocks(
        docs, sketch_block, "doc_id long, n_shingles long, buckets array<long>"
    )


def _generate_bucket_pairs(sketches: DataFrame, tables: Workspace) -> DataFrame:
    """Pair each bucket's smallest id ``a`` with every other member ``b``."""
    members = sketches.filter(col("doc_id").isNotNull()).select(
        explode("buckets").alias("bucket"), col("doc_id").alias("b")
    )
    id_bounds = members.groupBy("bucket").agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    # Materialize before the join so that adaptive query execution can split skewed buckets.
    shared_buckets = tables.store(
        id_bounds.filter("a < last").select("bucket", "a"), "shared-buckets"
    )
    return (
        members.join(shared_buckets, "bucket")
        .filter("a < b")
        .select("a", "b")
        .distinct()
    )


def _compute_verified_components(
    docs: DataFrame,
    pairs: DataFrame,
    shingle_words: int,
    percent: int,
    tables: Workspace,
) -> DataFrame:
    """Compute component labels covering all similar pairs in the candidate clusters of ``pairs``."""
    clusters = compute_component_labels(pairs).toDF("doc_id", "scope")
    candidate_docs = tables.store(
        docs.join(broadcast_if_small(clusters), "doc_id"), "suspects"
    )

    def verify_pairs(candidate_pairs: DataFrame) -> DataFrame:
        return tables.store(
            _verified(candidate_pairs, candidate_docs, shingle_words, percent), "links"
        )

    edges = verify_pairs(pairs)
    labels = compute_component_labels(edges)
    scopes = tables.store(
        _find_unresolved_scopes(_add_component_label(clusters, labels)), "unsettled"
    )
    if scopes.isEmpty():
        return labels

    unresolved_docs = _add_component_label(
        candidate_docs.join(broadcast_if_small(scopes), "scope"), labels
    )
    shingle_sets = tables.store(
        _build_distinct_shingle_sets(unresolved_docs, shingle_words), "sets"
    )
    entries = _add_component_label(
        build_prefix_index(shingle_sets, percent, tables), labels
    )
    entries = tables.store(entries, "entries")
    edges = edges.union(verify_pairs(find_likely_pairs(entries, tables)))

    entries = tables.replace(
        entries,
        _add_component_label(entries, compute_component_labels(edges)),
        "entries",
    )
    remaining_edges = verify_pairs(
        find_remaining_pairs(entries, shingle_sets, percent, tables)
    )
    return compute_component_labels(edges.union(remaining_edges))


def _add_component_label(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return relabel_nodes(
        rows.withColumn("component", col("doc_id")), "component", labels
    )


def _find_unresolved_scopes(members: DataFrame) -> DataFrame:
    """Return the candidate clusters that contain multiple components.

    Two-document clusters are skipped because their only pair has already been checked.
    """
    is_unresolved = (F.min("component") < F.max("component")) & (count("*") > 2)
    scope_status = members.groupBy("scope").agg(is_unresolved.alias("is_unsettled"))
    return scope_status.filter("is_unsettled").select("scope")


def _build_distinct_shingle_sets(
    unresolved_docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Deduplicate texts within each component and compute their shingle hashes and parities."""

    def hash_block(block: pa.RecordBatch) -> dict:
        shingle_sets = [
            hash_shingles(text, shingle_words) for text in to_utf8_bytes(block["text"])
        ]
        return {
            "doc_id": block["doc_id"],
            "scope": block["scope"],
            "items": [hashes.view(np.int64) for hashes in shingle_sets],
            "parities": list(map(parities, shingle_sets)),
        }

    distinct_docs = unresolved_docs.groupBy("scope", "component", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    schema = "doc_id long, scope long, items array<long>, parities array<long>"
    return map_blocks(distinct_docs, hash_block, schema)


def _verified(
    pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the pairs ``a``, ``b`` that meet the Jaccard threshold on raw shingles, not hashes."""

    def verify_block(block: pa.RecordBatch) -> dict:
        # A small cache is enough, as pairs with the same first document tend to be adjacent.
        get_cached_shingles = lru_cache(maxsize=4)(
            lambda text: get_shingles(text, shingle_words)
        )

        def is_similar(text_a: bytes, text_b: bytes) -> bool:
            if text_a == text_b:
                return True
            shingles_a = get_cached_shingles(text_a)
            shingles_b = get_cached_shingles(text_b)
            overlap = len(shingles_a & shingles_b)
            return 100 * overlap >= percent * (
                len(shingles_a) + len(shingles_b) - overlap
            )

        match_mask = map(
            is_similar, to_utf8_bytes(block["first_text"]), to_utf8_bytes(block["text"])
        )
        matches = block.select(["a", "b"]).filter(pa.array(match_mask))
        return {"a": matches["a"], "b": matches["b"]}

    pairs_with_text = pairs.join(
        docs.select(col("doc_id").alias("b"), "text"), "b"
    ).join(docs.select(col("doc_id").alias("a"), col("text").alias("first_text")), "a")
    return map_blocks(pairs_with_text, verify_block, "a long, b long")
