"""Shortest paths over a map grid whose edges connect adjacent cells.

Relaxing one edge per Spark job would take as many jobs as the longest path has edges. Instead, the
grid is partitioned into square tiles. A task runs Dijkstra's algorithm within a tile, whose size
bounds the work, and Spark propagates distances across tile borders until they converge.
"""

import heapq
import math
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, struct

from odograph.storage import materialize, workspace

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tile has at most TILE_SIZE ** 2 cells, with eight edges each.
TILE_SIZE = 64

_CELL_KEYS = ["cell_row", "cell_col"]
_TILE_KEYS = ["tile_row", "tile_col"]
_DISTANCE_SCHEMA = "cell_row int, cell_col int, distance double, is_pending boolean"


def compute_grid_distances(
    edges: DataFrame, sources: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute the shortest-path ``distance`` from any of ``sources`` to every reachable cell.

    Each edge goes from ``cell_row, cell_col`` to ``to_row, to_col`` and has a positive ``cost``.
    """
    tile_columns = {
        name: floor(F.col(axis) / tile_size)
        for name, axis in zip(_TILE_KEYS, _CELL_KEYS)
    }

    def solve_tile(key: tuple, tile_edges: pa.Table, tile_cells: pa.Table) -> pa.Table:
        return _run_tile_dijkstra(
            tuple(part.as_py() for part in key), tile_size, tile_edges, tile_cells
        )

    def relax_active_tiles(distances: DataFrame) -> DataFrame:
        pending_cells = distances.filter("is_pending")
        active_tiles = (
            pending_cells.withColumns(tile_columns).select(*_TILE_KEYS).distinct()
        )
        active_edges, active_cells = (
            df.withColumns(tile_columns)
            .join(active_tiles, _TILE_KEYS, "left_semi")
            .groupBy(*_TILE_KEYS)
            for df in (edges, distances)
        )
        candidates = active_edges.cogroup(active_cells).applyInArrow(
            solve_tile, _DISTANCE_SCHEMA
        )
        # Ties resolve to the non-pending row, so a cell is pending only if its distance improved.
        min_distances = (
            candidates.unionByName(distances.withColumn("is_pending", lit(False)))
            .groupBy(*_CELL_KEYS)
            .agg(F.min(struct("distance", "is_pending")).alias("best"))
        )
        return min_distances.select(*_CELL_KEYS, "best.*")

    initial_distances = sources.select(
        *_CELL_KEYS, lit(0.0).alias("distance"), lit(True).alias("is_pending")
    )
    with workspace(edges.sparkSession, "paths") as tables:
        distances = tables.store(initial_distances, "reached")
        while not distances.filter("is_pending").isEmpty():
            distances = tables.replace(
                distances, relax_active_tiles(distances), "reached"
            )
        return materialize(distances.drop("is_pending"), "distances")


def _run_tile_dijkstra(
    tile: tuple[int, int], tile_size: int, edges: pa.Table, cells: pa.Table
) -> pa.Table:
    """Run Dijkstra's algorithm from a tile's pending cells. Cells outside it become pending."""
    adjacency = defaultdict(list)
    for edge in edges.to_pylist():
        target = (edge["to_row"], edge["to_col"])
        adjacency[edge["cell_row"], edge["cell_col"]].append((target, edge["cost"]))

    known_cells = {
        (cell["cell_row"], cell["cell_col"]): cell for cell in cells.to_pylist()
    }
    distances = {node: cell["distance"] for node, cell in known_cells.items()}
    queue = sorted(
        (distances[node], node)
        for node, cell in known_cells.items()
        if cell["is_pending"]
    )
    while queue:
        distance, node = heapq.heappop(queue)
        for target, cost in adjacency.pop(node, ()):
            if distance + cost < distances.get(target, math.inf):
                distances[target] = distance + cost
                heapq.heappush(queue, (distance + cost, target))

    return pa.table(
        {
            "cell_row": pa.array([row for row, _ in distances], pa.int32()),
            "cell_col": pa.array([col for _, col in distances], pa.int32()),
            "distance": pa.array(distances.values(), pa.float64()),
            "is_pending": [
                (row // tile_size, col // tile_size) != tile for row, col in distances
            ],
        }
    )
