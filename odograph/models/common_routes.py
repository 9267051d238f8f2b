"""Discover common routes and flag deliveries that deviate from them.

A track is the set of grid cells that a vehicle visited on one delivery. Tracks are compared by the
Jaccard similarity of their cells. Tracks with identical endpoints and cells are deduplicated into
one shape, which is processed once and weighted by its track count.

Shapes with the same start and end area are bucketed with MinHash LSH. Each bucket's most
representative shape becomes a candidate prototype, and each shape is assigned to its most
representative candidate that meets the similarity threshold. This resolves dense clusters with only
a few comparisons per shape.

The remaining shapes go through an exact similarity join on their endpoints and rarest cells (prefix
filtering): first against existing prototypes, then against each other. No track stays unassigned if
it matches a prototype, or enough other unassigned tracks to become one. Cell bitmaps prune
dissimilar pairs inside the join.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from odograph.functions import geo
from odograph.functions.columns import all_not_null
from odograph.operators.buckets import join_across_owners
from odograph.storage import Workspace, materialize, workspace

# Width of a route's start and end areas in grid cells (about 3.3 km).
AREA_CELLS = 3

# Tracks with a Jaccard similarity of 0.5 share at least one bucket with 99% probability.
_BANDS, _HASHES_PER_BAND = 16, 2

_TRACK_KEYS = ["vehicle_id", "delivery_id"]
_CELL_KEYS = ["cell_row", "cell_col"]
# Columns that identify a shape. The digest comes first because it is the cheapest to sort.
_SHAPE_COLUMNS = ["digest", "ends", "cells"]
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]


def discover_routes(
    timed_points: DataFrame, min_deliveries: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Return one row per track with its route, if any, and its similarity to the route's prototype.

    A route is a prototype that at least ``min_deliveries`` tracks match at ``min_similarity`` or
    above. Its id, 'row,col>row,col#rank', encodes the start and end areas and its rank among the
    routes between them. If most tracks between two areas follow a route, the rest are flagged as
    deviating from the busiest one and are included in its ``route_deliveries``.
    """
    with workspace(timed_points.sparkSession, "routes") as tables:
        tracks = tables.store(_build_tracks(timed_points), "tracks")
        shapes = tables.store(_aggregate_shapes(tracks), "shapes")
        shapes = tables.replace(shapes, _assign_shape_ids(shapes), "shapes")
        assignments = _assign_prototypes(
            shapes, max(min_deliveries, 2), min_similarity, tables
        )
        assignments = tables.store(assignments, "followed")
        routes = tables.store(_build_routes(assignments), "routes")

        prototype_routes = routes.select("prototype", col("route").alias("own"))
        default_routes = routes.filter("is_usual").select(
            "ends", col("route").alias("usual")
        )
        shape_routes = (
            assignments.join(prototype_routes, "prototype", "left")
            .join(default_routes, "ends", "left")
            .withColumn("route", coalesce("own", "usual"))
            .select(
                *_SHAPE_COLUMNS,
                "tracks",
                "route.route_id",
                _compute_jaccard_similarity("route.prototype_cells"),
            )
        )
        shape_routes = tables.store(shape_routes, "placed")
        similarity_sum = F.sum(col("similarity") * col("tracks"))
        route_stats = shape_routes.groupBy("route_id").agg(
            F.sum("tracks").alias("route_deliveries"),
            (similarity_sum / F.sum("tracks")).alias("route_similarity"),
        )
        shape_routes = shape_routes.join(
            tables.store(route_stats, "totals"), "route_id", "left"
        )
        result = tracks.join(shape_routes, _SHAPE_COLUMNS).select(
            "track.*",
            size("cells").cast("long").alias("track_cells"),
            "route_id",
            "route_deliveries",
            "similarity",
            "route_similarity",
            coalesce(col("similarity") < min_similarity, lit(False)).alias("is_stray"),
        )
        return materialize(result, "routes")


def _compute_jaccard_similarity(other_cells: str) -> Column:
    intersection_size = array_size(array_intersect("cells", other_cells))
    union_size = array_size("cells") + array_size(other_cells) - intersection_size
    return (intersection_size / union_size).alias("similarity")


def _build_tracks(timed_points: DataFrame) -> DataFrame:
    """Return each ``track`` with its ``ends``, ``cells`` (bounded by the grid size) and digest."""
    visit = struct("event_time", *_CELL_KEYS)

    def get_area_id(endpoint: Column) -> Column:
        return concat_ws(
            ",", *(floor(endpoint[axis] / AREA_CELLS) for axis in _CELL_KEYS)
        )

    tracks = (
        timed_points.filter(all_not_null(*_TRACK_KEYS))
        .withColumns(geo.grid_cell_columns("cell", geo.CELLS_PER_DEGREE))
        # Ids often share a prefix, so leading with their hash makes the groups much faster to sort.
        .groupBy(xxhash64(*_TRACK_KEYS), *_TRACK_KEYS)
        .agg(
            concat_ws(">", get_area_id(F.min(visit)), get_area_id(F.max(visit))).alias(
                "ends"
            ),
            sort_array(collect_set(xxhash64(*_CELL_KEYS))).alias("cells"),
        )
        .withColumn("digest", xxhash64("ends", "cells"))
    )
    return tracks.select(struct(*_TRACK_KEYS).alias("track"), *_SHAPE_COLUMNS)


def _aggregate_shapes(tracks: DataFrame) -> DataFrame:
    """Return each distinct shape with its track count and highest track id."""
    return tracks.groupBy(*_SHAPE_COLUMNS).agg(
        count("*").alias("tracks"), F.max("track").alias("last")
    )


def _assign_shape_ids(shapes: DataFrame) -> DataFrame:
    """Assign ``shape`` ids, ordered by track id within each endpoint pair for tie-breaking."""
    ordered = shapes.orderBy(xxhash64("ends"), "last")
    return ordered.select(
        monotonically_increasing_id().alias("shape"), *_SHAPE_COLUMNS, "tracks"
    )


def _as_prototypes(shapes: DataFrame) -> DataFrame:
    return shapes.select(
        col("shape").alias("prototype"), col("cells").alias("prototype_cells")
    )


def _count_tracks(shapes: DataFrame) -> int:
    return shapes.agg(F.sum("tracks")).first()[0] or 0


def _assign_prototypes(
    shapes: DataFrame, min_deliveries: int, min_similarity: float, tables: Workspace
) -> DataFrame:
    """Add the ``prototype`` of each shape's route, or null if the shape matches no route."""
    shape_as_prototype = col("shape").alias("prototype")

    def verify_candidates(candidates: DataFrame, shape_lookup: DataFrame) -> DataFrame:
        shape_cells = shape_lookup.select("shape", "tracks", "cells")
        pairs = candidates.join(shape_cells, "shape").join(
            _as_prototypes(shape_lookup), "prototype"
        )
        matches = pairs.select(
            *candidates.columns,
            "tracks",
            _compute_jaccard_similarity("prototype_cells"),
        )
        return tables.store(
            matches.filter(col("similarity") >= min_similarity), "links"
        )

    assignments, remaining, use_lsh = [], shapes, True
    # LSH is cheaper than the exact search as long as each pass assigns most of the tracks.
    while use_lsh:
        matches = verify_candidates(
            _select_bucket_prototypes(remaining, tables), remaining
        )
        assigned = tables.store(
            _assign_supported_prototypes(matches, min_deliveries), "led"
        )
        prototypes = remaining.join(
            assigned.select(col("prototype").alias("shape")), "shape", "semi"
        )
        unassigned = remaining.join(assigned, "shape", "anti").withColumn(
            "leads", lit(False)
        )
        search_shapes = unassigned.unionByName(
            prototypes.withColumn("leads", lit(True))
        )
        search_shapes = tables.store(search_shapes, "searched")
        rare_cells = tables.store(
            _explode_rare_cells(search_shapes, min_similarity), "rare"
        )
        candidates = _find_candidate_pairs(
            rare_cells.filter("NOT leads"), rare_cells.filter("leads"), min_similarity
        )
        fallback_matches = verify_candidates(candidates, search_shapes)
        assignments += [
            assigned,
            _select_best_prototypes(fallback_matches, "similarity"),
        ]
        unmatched = (
            search_shapes.filter("NOT leads")
            .drop("leads")
            .join(fallback_matches, "shape", "anti")
        )
        unmatched = tables.store(unmatched, "left")
        remaining, use_lsh = unmatched, 0 < 2 * _count_tracks(
            unmatched
        ) < _count_tracks(remaining)

    rare_cells = tables.store(_explode_rare_cells(remaining, min_similarity), "rare")
    candidates = _find_candidate_pairs(rare_cells, rare_cells, min_similarity).union(
        remaining.select("shape", shape_as_prototype)
    )
    matches = verify_candidates(candidates, remaining).drop("similarity")
    # The prototype with the highest support keeps all its matches, so every pass creates a route.
    while True:
        support = matches.groupBy("prototype").agg(F.sum("tracks").alias("company"))
        supported_matches = matches.join(
            support.filter(col("company") >= min_deliveries), "prototype"
        )
        supported_matches = tables.store(supported_matches, "viable")
        if supported_matches.isEmpty():
            break
        assigned = tables.store(
            _assign_supported_prototypes(supported_matches, min_deliveries), "led"
        )
        assignments.append(assigned)
        matches = supported_matches.drop("company").join(
            assigned.select("shape"), "shape", "anti"
        )
        matches = matches.join(assigned.select(shape_as_prototype), "prototype", "anti")

    return shapes.join(
        reduce(DataFrame.unionByName, assignments).drop("tracks"), "shape", "left"
    )


def _assign_lsh_buckets(shapes: DataFrame) -> DataFrame:
    """Return each ``shape`` with its track count and its ``buckets``, one per MinHash band."""

    def hash_band(band: int) -> Column:
        hashes = (
            xxhash64("cell", lit(band), lit(row)) for row in range(_HASHES_PER_BAND)
        )
        return xxhash64("ends", *map(F.min, hashes))

    shape_cells = shapes.select(
        "shape", "tracks", "ends", explode("cells").alias("cell")
    )
    buckets = array(*map(hash_band, range(_BANDS))).alias("buckets")
    return shape_cells.groupBy("shape", "tracks", "ends").agg(buckets).drop("ends")


def _select_bucket_prototypes(shapes: DataFrame, tables: Workspace) -> DataFrame:
    """Pair each ``shape`` with its buckets' prototypes and their support scores (``company``)."""
    bucketed_shapes = tables.store(_assign_lsh_buckets(shapes), "banded")
    members = bucketed_shapes.select(
        "shape", "tracks", explode("buckets").alias("bucket")
    )
    bucket_sizes = members.groupBy("bucket").agg(F.sum("tracks").alias("size"))
    bucket_sizes = tables.store(bucket_sizes.filter("size > 1"), "buckets")
    # The total size of a shape's buckets is a proxy for the number of similar tracks.
    support = F.sum("size").over(Window.partitionBy("shape")).alias("company")
    members = members.join(bucket_sizes, "bucket").select("shape", "bucket", support)
    members = tables.replace(bucketed_shapes, members, "members")
    best_prototype = F.max(struct("company", col("shape").alias("prototype"))).alias(
        "leader"
    )
    bucket_prototypes = tables.store(
        members.groupBy("bucket").agg(best_prototype), "leaders"
    )
    # Repartition by shape so that deduplication and the later cell lookup share one shuffle.
    candidates = members.join(bucket_prototypes, "bucket").select("shape", "leader.*")
    return candidates.repartition("shape").distinct()


def _explode_rare_cells(shapes: DataFrame, min_similarity: float) -> DataFrame:
    """Explode enough of each shape's rarest cells that similar shapes must share at least one.

    ``spot`` is the join key, a hash of the endpoints and the cell. Keys unique to one shape are
    dropped. Each row carries the shape's cell count (``size``) and a bitmap instead of its cells.
    """
    shape_cells = (
        shapes.withColumn("size", size("cells"))
        .withColumn("spot", explode("cells"))
        .withColumn("spot", xxhash64("ends", "spot"))
        .drop(*_SHAPE_COLUMNS)
    )
    rarity_window = Window.partitionBy("shape").orderBy("count", "spot")
    shape_window = rarity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = pmod(shiftright("spot", 6), len(_BITMAP_COLUMNS))
    bit_mask = expr("1L << int(spot & 63)")
    bitmap = {
        name: bit_or(when(word_index == index, bit_mask).otherwise(0)).over(
            shape_window
        )
        for index, name in enumerate(_BITMAP_COLUMNS)
    }
    prefix_length = col("size") - floor(col("size") * min(min_similarity, 1.0)) + 1
    return (
        shape_cells.join(shape_cells.groupBy("spot").count(), "spot")
        .withColumns({**bitmap, "rank": row_number().over(rarity_window)})
        .filter((col("rank") <= prefix_length) & (col("count") > 1))
        .drop("tracks", "count", "rank")
    )


def _find_candidate_pairs(
    shapes: DataFrame, prototypes: DataFrame, min_similarity: float
) -> DataFrame:
    """Join on rare cells to find candidate (``shape``, ``prototype``) pairs, without self-pairs."""
    pairs = join_across_owners(prototypes, shapes, ["spot"], "shape")
    shape_size = col("visitor.size")
    prototype_size = col("resident.size")
    # Each differing bit implies at least one cell in the symmetric difference of the two shapes.
    xor_words = (
        col(f"visitor.{name}").bitwiseXOR(col(f"resident.{name}"))
        for name in _BITMAP_COLUMNS
    )
    min_diff = greatest(
        reduce(operator.add, map(bit_count, xor_words)),
        F.abs(shape_size - prototype_size),
    )
    candidates = pairs.filter(
        (shape_size + prototype_size - min_diff)
        / (shape_size + prototype_size + min_diff)
        >= min_similarity
    )
    return candidates.select(
        "visitor.shape", col("resident.shape").alias("prototype")
    ).distinct()


def _select_best_prototypes(matches: DataFrame, score_column: str) -> DataFrame:
    best_prototype = F.max(struct(score_column, "prototype"))["prototype"]
    return matches.groupBy("shape", "tracks").agg(best_prototype.alias("prototype"))


def _assign_supported_prototypes(matches: DataFrame, min_deliveries: int) -> DataFrame:
    """Assign each shape its best-supported ``prototype`` of those ranked first by enough tracks."""
    first_choices = _select_best_prototypes(matches, "company")
    votes = first_choices.groupBy("prototype").agg(F.sum("tracks").alias("votes"))
    supported_prototypes = votes.filter(col("votes") >= min_deliveries)
    return _select_best_prototypes(
        matches.join(supported_prototypes, "prototype", "semi"), "company"
    )


def _build_routes(assignments: DataFrame) -> DataFrame:
    """Build one route per prototype. ``is_usual`` marks the default route for unmatched tracks."""
    prototype_counts = assignments.groupBy("ends", "prototype").agg(
        F.sum("tracks").alias("count")
    )
    endpoint_counts = assignments.groupBy("ends").agg(F.sum("tracks").alias("traffic"))
    endpoint_window = Window.partitionBy("ends")
    rank = row_number().over(endpoint_window.orderBy(desc("count"), "prototype"))
    is_default = (rank == 1) & (
        2 * F.sum("count").over(endpoint_window) > col("traffic")
    )
    route = struct(concat_ws("#", "ends", rank).alias("route_id"), "prototype_cells")
    routes = prototype_counts.join(_as_prototypes(assignments), "prototype").join(
        endpoint_counts, "ends"
    )
    return routes.select(
        "ends", "prototype", route.alias("route"), is_default.alias("is_usual")
    )
