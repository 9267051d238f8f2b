"""Stop-order optimisation for open tours (TSP with a fixed first stop and no return leg)."""

import sys
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from odograph.functions.geo import EARTH_RADIUS_KM

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tours with at most this many stops are solved by exhaustive search.
MAX_EXACT_STOPS = 8

_TOLERANCE_KM = 1e-4
# Well above the tolerance, so rounding never prevents a reported reversal from being applied.
_MIN_IMPROVEMENT_KM = 5e-4


def tour_plan(latitudes: Column, longitudes: Column) -> Column:
    """Plan a tour from coordinate arrays in driven order.

    Returns each stop's ``planned_no`` along with the driven and planned lengths. Tours with more
    than :data:`MAX_EXACT_STOPS` stops are improved with 2-opt until no segment reversal shortens
    them, which takes linear memory and quadratic time in the number of stops.
    """

    @arrow_udf(
        "struct<planned_no: array<bigint>, driven_km: double, planned_km: double>"
    )
    def plan_tours(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        orders_by_size = {
            n: _enumerate_orders(n) for n in range(1, MAX_EXACT_STOPS + 1)
        }
        rows = []
        for tour_lats, tour_lons in zip(latitudes, longitudes):
            stops = _to_unit_vectors(
                tour_lats.values.to_numpy(), tour_lons.values.to_numpy()
            )
            use_exact = len(stops) <= MAX_EXACT_STOPS
            order = (
                _select_shortest_order(orders_by_size[len(stops)], stops)
                if use_exact
                else _solve_with_two_opt(stops)
            )
            rows.append(
                (
                    np.argsort(order) + 1,
                    _tour_length_km(stops),
                    _tour_length_km(stops[order]),
                )
            )
        columns = map(pa.array, zip(*rows))
        return pa.StructArray.from_arrays(
            columns, ["planned_no", "driven_km", "planned_km"]
        )

    return plan_tours(latitudes, longitudes)


def optimise_segment_order(stops: Column) -> Column:
    """Return an optimised order of ``stops`` as indexes, keeping both endpoints fixed."""

    def optimise_order(stops: np.ndarray) -> np.ndarray:
        input_order = np.arange(len(stops))
        greedy_order = np.append(
            _order_by_nearest_neighbour(stops[:-1]), input_order[-1]
        )
        initial_order = min(
            input_order, greedy_order, key=lambda x: _tour_length_km(stops[x])
        )
        return _two_opt(stops, initial_order, input_order < input_order[-1])

    @arrow_udf("array<bigint>")
    def optimise_batch(segments: pa.Array) -> pa.Array:
        return pa.array(
            [optimise_order(_stops_to_unit_vectors(segment)) for segment in segments]
        )

    return optimise_batch(stops)


def optimise_piece_order(endpoints: Column) -> Column:
    """Return an optimised order of the tour pieces' endpoints as indexes, keeping pieces intact."""

    def optimise_order(endpoints: np.ndarray) -> np.ndarray:
        return _two_opt(
            endpoints, np.arange(len(endpoints)), np.arange(len(endpoints)) % 2 == 1
        )

    @arrow_udf("array<bigint>")
    def optimise_batch(tours: pa.Array) -> pa.Array:
        return pa.array(
            [optimise_order(_stops_to_unit_vectors(tour)) for tour in tours]
        )

    return optimise_batch(endpoints)


def find_best_reversals(
    stops: Column, other_stops: Column, other_ends_tour: Column
) -> Column:
    """Find the best 2-opt move for each leg of a segment, with its ``other_leg`` and ``saving``.

    A leg is indexed by its starting stop. The last stop of a tour has a zero-length leg.
    """

    def find_moves(
        vectors: np.ndarray, other_vectors: np.ndarray, ends_tour: bool
    ) -> Iterator[tuple]:
        other_legs_km = _distance_km(other_vectors[:-1], other_vectors[1:])
        from_start_km = _distance_km(vectors[0], other_vectors)
        for leg, leg_km in enumerate(_distance_km(vectors[:-1], vectors[1:])):
            savings = leg_km - from_start_km
            from_end_km = _distance_km(vectors[leg + 1], other_vectors)
            savings[:-1] += other_legs_km - from_end_km[1:]
            savings[-1] *= ends_tour
            if vectors is other_vectors:
                savings[: leg + 1] = 0
            if savings.max() > _MIN_IMPROVEMENT_KM:
                yield savings.max(), leg, savings.argmax()
            from_start_km = from_end_km

    @arrow_udf("array<struct<saving: double, leg: bigint, other_leg: bigint>>")
    def find_reversals(
        segments: pa.Array, other_segments: pa.Array, ends_tour_flags: pa.Array
    ) -> pa.Array:
        rows = []
        for segment, other_segment, ends_tour in zip(
            segments, other_segments, ends_tour_flags.to_pylist()
        ):
            vectors = _stops_to_unit_vectors(segment)
            rows.append(
                list(
                    find_moves(
                        vectors,
                        (
                            vectors
                            if segment == other_segment
                            else _stops_to_unit_vectors(other_segment)
                        ),
                        ends_tour,
                    )
                )
            )
        fields = {"saving": pa.float64(), "leg": pa.int64(), "other_leg": pa.int64()}
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return find_reversals(stops, other_stops, other_ends_tour)


def _stops_to_unit_vectors(stops: pa.ListScalar) -> np.ndarray:
    return _to_unit_vectors(
        *(stops.values.field(x).to_numpy() for x in ("latitude", "longitude"))
    )


def _to_unit_vectors(latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )


def _distance_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    chord = np.linalg.norm(a - b, axis=-1)
    antipodal_chord = np.linalg.norm(a + b, axis=-1)
    return 2 * EARTH_RADIUS_KM * np.arctan2(chord, antipodal_chord)


def _tour_length_km(stops: np.ndarray) -> float:
    return float(_distance_km(stops[:-1], stops[1:]).sum())


def _enumerate_orders(num_stops: int) -> np.ndarray:
    """Return all permutations with the first stop fixed, starting with the driven order."""
    return np.array([(0, *rest) for rest in permutations(range(1, num_stops))])


def _select_shortest_order(orders: np.ndarray, stops: np.ndarray) -> np.ndarray:
    lengths = _distance_km(stops[:, None], stops)[orders[:, :-1], orders[:, 1:]].sum(
        axis=1
    )
    return orders[np.argmax(lengths <= lengths.min() + _TOLERANCE_KM)]


def _order_by_nearest_neighbour(stops: np.ndarray) -> np.ndarray:
    order = np.arange(len(stops))
    for i in range(1, len(stops)):
        nearest = i + _distance_km(stops[order[i - 1]], stops[order[i:]]).argmin()
        order[[i, nearest]] = order[[nearest, i]]
    return order


def _solve_with_two_opt(stops: np.ndarray) -> np.ndarray:
    order = min(
        np.arange(len(stops)),
        _order_by_nearest_neighbour(stops),
        key=lambda x: _tour_length_km(stops[x]),
    )
    return _two_opt(stops, order, np.full(len(stops), True))


def _two_opt(
    stops: np.ndarray, order: np.ndarray, can_cut_after: np.ndarray
) -> np.ndarray:
    """Apply 2-opt to ``order`` until it converges, cutting only where ``can_cut_after`` is true."""
    has_improved = True
    while has_improved:
        has_improved = False
        for start in np.flatnonzero(can_cut_after[:-2]) + 1:
            prev_stop = stops[order[start - 1]]
            tail = stops[order[start:]]
            savings = _distance_km(prev_stop, tail[0]) - _distance_km(prev_stop, tail)
            savings[:-1] += _distance_km(tail[:-1], tail[1:]) - _distance_km(
                tail[0], tail[1:]
            )
            savings *= can_cut_after[start:]
            if savings.max() > _TOLERANCE_KM:
                segment = slice(start, start + savings.argmax() + 1)
                order[segment] = order[segment][::-1]
                has_improved = True
    return order
