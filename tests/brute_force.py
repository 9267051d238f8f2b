"""Single-machine reference implementations of the library's distributed algorithms."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence

Point = tuple[float, float]


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components


def shortest_path_costs(source: Hashable, edge_costs: Mapping[tuple, float]) -> dict:
    """Run Bellman-Ford from ``source``. ``edge_costs`` maps (src, dst) to a cost."""
    path_costs, changed = {source: 0.0}, True
    while changed:
        changed = False
        for (src, dst), cost in edge_costs.items():
            if src in path_costs and path_costs[src] + cost < path_costs.get(
                dst, math.inf
            ):
                path_costs[dst], changed = path_costs[src] + cost, True
    return path_costs


def douglas_peucker(line: Sequence[Point], tolerance: float) -> list[int]:
    """Simplify a polyline and return the indices of the retained points."""
    retained_indices = {0, len(line) - 1}
    stack = [(0, len(line) - 1)]
    while stack:
        first, last = stack.pop()
        distances = [
            _distance_to_segment(x, line[first], line[last])
            for x in line[first + 1 : last]
        ]
        if distances and max(distances) > tolerance:
            farthest = first + 1 + distances.index(max(distances))
            retained_indices.add(farthest)
            stack += [(first, farthest), (farthest, last)]
    return sorted(retained_indices)


def _distance_to_segment(point: Point, start: Point, end: Point) -> float:
    direction = [b - a for a, b in zip(start, end)]
    squared_length = direction[0] * direction[0] + direction[1] * direction[1]
    dot_product = (point[0] - start[0]) * direction[0] + (
        point[1] - start[1]
    ) * direction[1]
    fraction = min(max(dot_product / squared_length, 0), 1) if squared_length else 0
    offset = [
        p - (a + fraction * delta) for p, a, delta in zip(point, start, direction)
    ]
    return math.sqrt(offset[0] * offset[0] + offset[1] * offset[1])


def centroid(points: Sequence[Point]) -> Point:
    return tuple(sum(axis) / len(points) for axis in zip(*points))


def assign_clusters(
    points: Iterable[Point], centres: Sequence[Point]
) -> list[list[Point]]:
    """Group the points by their nearest cluster centre."""
    clusters = [[] for _ in centres]
    for point in points:
        distances = [math.dist(point, centre) for centre in centres]
        clusters[distances.index(min(distances))].append(point)
    return clusters


def great_circle_metres(a: Mapping, b: Mapping) -> float:
    """Compute the great-circle distance between two rows' positions from the chord length."""

    def to_unit_vector(row: Mapping) -> tuple[float, float, float]:
        lat = math.radians(row["latitude"])
        lon = math.radians(row["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2, 1))
    )


def rank_error(values: Iterable[float], estimate: float, quantile: float) -> float:
    """Return the rank distance from ``quantile`` to ``estimate``, which must be in ``values``."""
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, f"{estimate} is not among the values"
    target_rank = quantile * len(sorted_values)
    return max(min_rank - target_rank, target_rank - max_rank, 0)
