"""Douglas-Peucker line simplification for lines of any length.

Short lines are simplified in batches with NumPy. A longer line is first split iteratively, at
points that the algorithm would retain anyway, until every piece is short.

In each pass, one task receives the head and tail of a long piece, plus only the convex hull
candidates from its middle. It keeps splitting while the split points fall in the head or tail.
Every pass therefore either splits a piece in its middle or consumes its entire head or tail,
even in the worst case where each split removes only one point.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from odograph.functions.columns import alias_columns
from odograph.operators.farthest import (
    FarthestPointSearch,
    compute_hull_candidate_mask,
    compute_simplification_mask,
    squared_distance,
)
from odograph.operators.sequences import Sequences, count_of
from odograph.storage import materialize, workspace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum points in a short line. No task holds more than twice this many from any one line.
MAX_PIECE_POINTS = 50_000
# Cap on hull candidates from a piece's middle. At the cap, only the farthest are collected and
# only one split is made.
_MAX_CORNERS = 1000
_JOIN_BIN_SIZE = 128

_AXES = ("longitude", "latitude")
_HEAD, _MIDDLE, _TAIL = range(3)


def simplify(
    points: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tolerance: float,
    max_piece_points: int = MAX_PIECE_POINTS,
) -> DataFrame:
    """Simplify each line to within ``tolerance`` degrees and return the retained points.

    ``keys`` identify a line and must be non-null; ``order_by`` must be unique within a line. The
    result has the key and ordering columns, the coordinates, ``point_no`` (the rank among the
    line's retained points) and ``line_points`` (the point count before simplification).
    """
    keys = list(keys)
    points = points.select(*keys, struct(*order_by, *_AXES).alias("point"))
    sizes = points.groupBy(*keys).agg(count("*").alias("line_points"))
    long_lines = materialize(
        sizes.filter(col("line_points") > max_piece_points), "long-lines"
    )
    if long_lines.isEmpty():
        simplified = _simplify_short_lines(points, keys, tolerance)
    else:
        short_result = _simplify_short_lines(
            points.join(long_lines, keys, "left_anti"), keys, tolerance
        )
        long_result = _simplify_long_lines(
            points.join(long_lines, keys), keys, tolerance, max_piece_points
        )
        simplified = short_result.unionByName(long_result.select(*short_result.columns))
    return simplified.select(*keys, "point.*", "point_no", "line_points")


def _clipped_column_ratio(part: Column, whole: Column) -> Column:
    return when(whole > 0, least(greatest(part / whole, lit(0)), lit(1))).otherwise(0)


def _simplify_short_lines(
    points: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Simplify lines that are known to fit in a single task."""

    @arrow_udf("array<int>")
    def find_retained_indexes(xs: pa.Array, ys: pa.Array) -> pa.Array:
        sizes = xs.value_lengths().to_numpy().astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        xy = np.stack([xs.flatten().to_numpy(), ys.flatten().to_numpy()])
        retained = np.flatnonzero(
            compute_simplification_mask(xy, bounds[:-1], bounds[1:] - 1, tolerance)
        )
        offsets = np.searchsorted(retained, bounds)
        indexes = retained - np.repeat(bounds[:-1], np.diff(offsets))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), indexes.astype(np.int32)
        )

    lines = points.groupBy(*keys).agg(sort_array(collect_list("point")).alias("line"))
    indexed = lines.withColumn(
        "places", find_retained_indexes(*(col("line")[axis] for axis in _AXES))
    )
    return indexed.select(
        *keys, "line", posexplode_outer("places").alias("rank", "place")
    ).select(
        *keys,
        get("line", "place").alias("point"),
        (col("rank") + 1).cast("long").alias("point_no"),
        size("line").cast("long").alias("line_points"),
    )


def _simplify_long_lines(
    points: DataFrame, keys: list[str], tolerance: float, max_points: int
) -> DataFrame:
    """Simplify lines longer than ``max_points``. Expects each line's size in ``line_points``."""
    numbered = Sequences.of(points, keys, ["point"]).so_far(place=count_of()).rows
    block_size = max(max_points // 2, 1)
    with workspace(points.sparkSession, "long-lines") as temp_tables:
        vertices = temp_tables.store(
            _build_vertices(numbered, keys, block_size), "vertices"
        )
        initial_piece = {
            "start": F.min("vertex"),
            "end": F.max("vertex"),
            "is_flat": lit(False),
        }
        pieces = temp_tables.store(
            vertices.groupBy(*keys).agg(*alias_columns(initial_piece)), "pieces"
        )
        needs_split = ~col("is_flat") & (
            col("end.place") - col("start.place") >= max(max_points, 2)
        )
        while not pieces.filter(needs_split).isEmpty():
            members = _join_pieces(vertices, pieces.filter(needs_split), keys)
            split_pieces = _split(members, keys, tolerance, block_size)
            pieces = temp_tables.replace(
                pieces, pieces.filter(~needs_split).unionByName(split_pieces), "pieces"
            )
        simplified = materialize(
            _simplify_pieces(vertices, pieces, keys, tolerance), "kept"
        )
    return Sequences.of(simplified, keys, ["point"]).so_far(point_no=count_of()).rows


def _build_vertices(numbered: DataFrame, keys: list[str], block: int) -> DataFrame:
    """Return each point as a ``vertex``, with its ``block`` and hull candidate flag ``is_corner``."""

    @arrow_udf("array<boolean>")
    def flag_hull_candidates(lines: pa.Array) -> pa.Array:
        masks = [
            compute_hull_candidate_mask(_extract_coordinates(line.values))
            for line in lines
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    blocks = numbered.groupBy(
        *keys, "line_points", floor(col("place") / block).alias("block")
    )
    vertex = struct("place", *(col("point")[axis].alias(axis) for axis in _AXES))
    return (
        blocks.agg(
            sort_array(collect_list("point")).alias("point"), F.min("place").alias("at")
        )
        .withColumn("is_corner", flag_hull_candidates("point"))
        .withColumn("place", sequence("at", col("at") + size("point") - 1))
        .withColumn("members", arrays_zip("point", "place", "is_corner"))
        .select(*keys, "line_points", "block", inline_outer("members"))
        .withColumn("vertex", vertex)
    )


def _extract_coordinates(points: pa.StructArray) -> np.ndarray:
    return np.stack([points.field(axis).to_numpy() for axis in _AXES])


def _simplify_pieces(
    vertices: DataFrame, pieces: DataFrame, keys: list[str], tolerance: float
) -> DataFrame:
    is_endpoint = col("place").isin(col("start.place"), col("end.place"))
    members = _join_pieces(vertices, pieces, keys).filter(is_endpoint | ~col("is_flat"))
    members = members.withColumnRenamed("line_points", "whole_line")
    simplified = _simplify_short_lines(
        members, [*keys, "whole_line", "start"], tolerance
    )
    # Deduplicate shared endpoints: each piece starts with the last point of the previous piece.
    deduplicated = simplified.filter((col("point_no") > 1) | (col("start.place") == 1))
    return deduplicated.select(*keys, "point", col("whole_line").alias("line_points"))


def _get_endpoint_blocks(block: int) -> list[Column]:
    return [floor(col(f"{endpoint}.place") / block) for endpoint in ("start", "end")]


def _join_pieces(vertices: DataFrame, pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Match vertices to the pieces containing them, using a binned range join to avoid a hot key."""
    binned_pieces = pieces.withColumn(
        "stretch", explode(sequence(*_get_endpoint_blocks(_JOIN_BIN_SIZE)))
    )
    binned_vertices = vertices.withColumn(
        "stretch", floor(col("place") / _JOIN_BIN_SIZE)
    )
    joined = binned_vertices.join(binned_pieces, [*keys, "stretch"])
    return joined.filter(col("place").between(col("start.place"), col("end.place")))


def _split(
    members: DataFrame, keys: list[str], tolerance: float, block: int
) -> DataFrame:
    """Split each piece as far as its head, tail and hull candidates allow, or mark it flat."""

    @arrow_udf("array<struct<low: int, high: int, is_flat: boolean>>")
    def split_outlines(outlines: pa.Array) -> pa.Array:
        part_type = pa.struct(
            {"low": pa.int32(), "high": pa.int32(), "is_flat": pa.bool_()}
        )
        return pa.array(
            [_cut(x.values, tolerance) for x in outlines], pa.list_(part_type)
        )

    piece_keys = [*keys, "start", "end"]
    first_block, last_block = _get_endpoint_blocks(block)
    zone = when(col("block") <= first_block + 1, _HEAD).when(
        col("block") < last_block - 1, _MIDDLE
    )
    members = members.withColumn("zone", zone.otherwise(_TAIL))
    coordinates = (
        [col(name)[axis] for axis in _AXES] for name in ("vertex", "start", "end")
    )
    distance = sqrt(squared_distance(*coordinates, _clipped_column_ratio))
    distance_window = Window.partitionBy(*piece_keys).orderBy(distance.desc(), "vertex")
    hull_candidates = (
        members.filter((col("zone") == _MIDDLE) & col("is_corner"))
        .groupBy(*piece_keys, "zone", *(f"vertex.{axis}" for axis in _AXES))
        .agg(F.min("vertex").alias("vertex"))
        .withColumn("rank", row_number().over(distance_window))
        .filter(col("rank") <= _MAX_CORNERS)
        .select(*piece_keys, "zone", "vertex")
    )
    outlines = (
        hull_candidates.union(
            members.filter(col("zone") != _MIDDLE).select(*hull_candidates.columns)
        )
        .groupBy(*piece_keys)
        .agg(sort_array(collect_list(struct("vertex", "zone"))).alias("outline"))
    )

    def build_piece(part: Column) -> Column:
        start, end = (get("outline", part[x])["vertex"] for x in ("low", "high"))
        return struct(
            *alias_columns({"start": start, "end": end, "is_flat": part["is_flat"]})
        )

    with_parts = outlines.withColumn("parts", split_outlines("outline"))
    return with_parts.select(*keys, inline(transform("parts", build_piece)))


def _cut(outline: pa.StructArray, tolerance: float) -> list[tuple[int, int, bool]]:
    """Split one piece into ``(low, high, is_flat)`` parts, with indexes into ``outline``.

    ``is_flat`` is true only if the part is known to be within tolerance.
    """
    middle_start, tail_start = np.searchsorted(
        outline.field("zone").to_numpy(), [_MIDDLE, _TAIL]
    )
    search = FarthestPointSearch(
        _extract_coordinates(outline.field("vertex")), tolerance
    )
    low, high, parts = 0, len(outline) - 1, []
    while (farthest := search.between(low, high)) is not None:
        if farthest < middle_start:
            parts.append((low, farthest, False))
            low = farthest
        else:
            parts.append((farthest, high, False))
            high = farthest
        # Hull candidates represent the middle only if it is unsplit and none were truncated.
        if high < tail_start or tail_start - middle_start == _MAX_CORNERS:
            return [*parts, (low, high, False)]
    return [*parts, (low, high, True)]
