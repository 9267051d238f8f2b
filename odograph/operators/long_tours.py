"""Distributed route optimisation for tours that are too long for a single task.

A tour is stored as one row per stop. The initial order is the shorter of the driven order and a
Z-order curve. These steps repeat until no 2-opt reversal gives a worthwhile saving:

1. Split the tour into segments of bounded size and optimise each with its endpoints fixed.
2. Search every pair of nearby segments for reversals between their legs.
3. Cut the tour at the legs of the best reversals and reorder the pieces using only their endpoints.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from odograph.functions.geo import great_circle_km
from odograph.operators.partitions import get_shuffle_partitions
from odograph.operators.sequences import Sequences, count_of
from odograph.operators.tours import (
    find_best_reversals,
    optimise_piece_order,
    optimise_segment_order,
)
from odograph.storage import Workspace

_CURVE_BITS = 30
_SEGMENT_PAIR_KEYS = ("stretch", "other")


def plan_long_tours(stops: DataFrame, max_legs: int, workspace: Workspace) -> DataFrame:
    """Return ``planned_no`` per ``tour`` and ``driven_no``, with the driven and planned lengths.

    ``stops`` must have ``tour``, ``driven_no`` and a position. A segment has at most ``max_legs``
    legs. The result is readable only for the lifetime of ``workspace``.
    """
    stop = struct("driven_no", "latitude", "longitude").alias("stop")
    driven = stops.select("tour", stop, (col("driven_no") - 1).alias("place"))
    driven_km = workspace.store(
        _compute_tour_lengths(driven, max_legs, "driven_km"), "lengths"
    )
    z_ordered = workspace.store(_sort_by_z_order(driven), "curved")
    comparison = _compute_tour_lengths(z_ordered, max_legs, "curved_km").join(
        driven_km, "tour"
    )
    improved_tours = workspace.store(
        comparison.filter("curved_km < driven_km").select("tour"), "shortened"
    )
    initial = z_ordered.join(improved_tours, "tour").unionByName(
        driven.join(improved_tours, "tour", "anti")
    )

    current = workspace.store(initial, "order")
    finished = []
    while not current.isEmpty():
        segments = workspace.store(
            _optimise_segments(_split_into_segments(current, max_legs)), "stretches"
        )
        cuts = workspace.store(_find_cut_points(segments, max_legs), "cuts")
        converged = segments.join(cuts, "tour", "anti")
        finished.append(
            workspace.store(_explode_stops(converged, max_legs), "finished")
        )
        current = workspace.replace(
            current,
            _reorder_pieces(_explode_stops(segments, max_legs), cuts, max_legs),
            "order",
        )
        workspace.release(segments, cuts)

    planned = reduce(DataFrame.unionByName, finished)
    lengths = workspace.store(
        _compute_tour_lengths(planned, max_legs, "planned_km").join(driven_km, "tour"),
        "lengths",
    )
    return planned.join(lengths, "tour").select(
        "tour",
        "stop.driven_no",
        (col("place") + 1).alias("planned_no"),
        "driven_km",
        # Summing the same legs in a different order can change the floating-point result.
        least("planned_km", "driven_km").alias("planned_km"),
    )


def _distance_km(a: Column, b: Column) -> Column:
    return great_circle_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def _compute_leg_lengths() -> Column:
    destinations = F.slice("stops", 2, size("stops") - 1)
    return transform(destinations, lambda stop, i: _distance_km(col("stops")[i], stop))


def _compute_tour_lengths(
    ordered_stops: DataFrame, max_legs: int, output_col: str
) -> DataFrame:
    length = aggregate(_compute_leg_lengths(), lit(0.0), lambda total, leg: total + leg)
    return (
        _split_into_segments(ordered_stops, max_legs)
        .groupBy("tour")
        .agg(F.sum(length).alias(output_col))
    )


def _sort_by_z_order(ordered_stops: DataFrame) -> DataFrame:
    """Renumber each tour's stops along a Z-order curve, keeping the first stop fixed."""
    axes = [
        floor((col(axis) + 180) / 361 * 2**_CURVE_BITS)
        for axis in ("stop.latitude", "stop.longitude")
    ]
    # Parsing binary digits as base 4 spaces the bits out for interleaving.
    lat_bits, lon_bits = (conv(F.bin(axis), 4, 10).cast("long") for axis in axes)
    keyed = ordered_stops.withColumn(
        "curve", when(col("place") > 0, 2 * lat_bits + lon_bits).otherwise(-1)
    )
    numbered = (
        Sequences.of(keyed, ["tour"], ["curve", "place"]).so_far(number=count_of()).rows
    )
    return numbered.select("tour", "stop", (col("number") - 1).alias("place"))


def _split_into_segments(ordered_stops: DataFrame, max_legs: int) -> DataFrame:
    """Collect ordered ``stops`` per segment (``stretch``). Adjacent segments share an endpoint."""
    stop_index = col("place")
    segment_id = floor(col("place") / max_legs)
    is_shared = (stop_index > 0) & (stop_index % max_legs == 0)
    segment_ids = when(is_shared, array(segment_id - 1, segment_id)).otherwise(
        array(segment_id)
    )
    return (
        ordered_stops.withColumn("stretch", explode(segment_ids))
        .repartition(
            get_shuffle_partitions(ordered_stops.sparkSession), "tour", "stretch"
        )
        .groupBy("tour", "stretch")
        .agg(sort_array(collect_list(struct("place", "stop")))["stop"].alias("stops"))
    )


def _explode_stops(segments: DataFrame, max_legs: int) -> DataFrame:
    exploded = segments.select(
        "tour", "stretch", posexplode("stops").alias("index", "stop")
    )
    stop_index = col("stretch") * max_legs + col("index")
    return exploded.filter(col("index") < max_legs).select(
        "tour", "stop", stop_index.alias("place")
    )


def _take_elements(values_col: str, indexes_col: str) -> Column:
    return transform(indexes_col, lambda i: col(values_col)[i.cast("int")])


def _optimise_segments(segments: DataFrame) -> DataFrame:
    ordered = segments.withColumn("order", optimise_segment_order(col("stops")))
    return ordered.select(
        "tour", "stretch", _take_elements("stops", "order").alias("stops")
    )


def _find_cut_points(segments: DataFrame, max_legs: int) -> DataFrame:
    """Return ``ends``, the sorted piece endpoint indexes, for each tour that can be shortened."""
    # A reversal helps only if one of its new legs is shorter than the old leg at the same stop.
    centre = get("stops", (size("stops") / 2).cast("int"))
    radius = array_max(transform("stops", lambda stop: _distance_km(centre, stop)))
    search_radius = radius + coalesce(array_max(_compute_leg_lengths()), lit(0.0))
    search_areas = segments.select(
        "tour", "stretch", centre.alias("centre"), search_radius.alias("reach")
    )
    last_index = F.max(col("stretch") * max_legs + size("stops") - 1).alias(
        "last_place"
    )
    tour_bounds = segments.groupBy("tour").agg(
        F.max("stretch").alias("last"), last_index
    )
    num_partitions = get_shuffle_partitions(segments.sparkSession)

    reversals = find_best_reversals(
        col("stops"), col("other_stops"), col("other") == col("last")
    )
    cut, other_cut = (
        col(x) * max_legs + col(y)
        for x, y in zip(_SEGMENT_PAIR_KEYS, ("leg", "other_leg"))
    )
    saving_window = Window.partitionBy("tour").orderBy(desc("saving"), "cuts")
    cut_indexes = array_distinct(flatten(collect_list("cuts")))
    piece_ends = array_union(cut_indexes, array("last_place"))
    piece_starts = transform(
        piece_ends, lambda index: (index + 1) % (col("last_place") + 1)
    )
    return (
        search_areas.join(tour_bounds, "tour")
        .repartition(num_partitions, "tour", "stretch")
        .withColumn("other", explode(sequence("stretch", "last")))
        .join(
            search_areas.toDF("tour", "other", "other_centre", "other_reach"),
            ["tour", "other"],
        )
        .filter(
            _distance_km(col("centre"), col("other_centre"))
            < col("reach") + col("other_reach")
        )
        .join(segments, ["tour", "stretch"])
        .join(segments.toDF("tour", "other", "other_stops"), ["tour", "other"])
        .repartition(num_partitions, "tour", *_SEGMENT_PAIR_KEYS)
        .select("tour", "last_place", *_SEGMENT_PAIR_KEYS, inline(reversals))
        .select("tour", "last_place", "saving", array(cut, other_cut).alias("cuts"))
        # Lower-ranked reversals are found again in the next pass if they still shorten the tour.
        .withColumn("rank", row_number().over(saving_window))
        .filter(col("rank") <= max_legs)
        .groupBy("tour", "last_place")
        .agg(sort_array(concat(piece_starts, piece_ends)).alias("ends"))
        .drop("last_place")
    )


def _reorder_pieces(
    ordered_stops: DataFrame, cuts: DataFrame, max_legs: int
) -> DataFrame:
    """Return the tours in ``cuts``, shortened by reordering and reversing their pieces."""
    endpoints = cuts.select("tour", explode("ends").alias("place")).join(
        ordered_stops, ["tour", "place"]
    )
    entry_index = col("entry")
    exit_index = col("leaving")
    visit_window = Window.partitionBy("tour").orderBy("turn")
    piece_size = F.abs(exit_index - entry_index) + 1
    segment_ids = sequence(floor(entry_index / max_legs), floor(exit_index / max_legs))
    pieces = (
        endpoints.groupBy("tour")
        .agg(sort_array(collect_list(struct("place", "stop"))).alias("ends"))
        .withColumn("order", optimise_piece_order(col("ends.stop")))
        .select(
            "tour",
            posexplode(_take_elements("ends", "order")["place"]).alias("turn", "entry"),
        )
        .withColumn("leaving", lead("entry").over(visit_window))
        .filter(col("turn") % 2 == 0)
        .withColumn("offset", F.sum(piece_size).over(visit_window) - piece_size)
        .withColumn("stretch", explode(segment_ids))
    )
    stop_index = col("place")
    return (
        ordered_stops.withColumn("stretch", floor(stop_index / max_legs))
        .join(pieces, ["tour", "stretch"])
        .filter(
            stop_index.between(
                least(entry_index, exit_index), greatest(entry_index, exit_index)
            )
        )
        .select(
            "tour",
            "stop",
            (col("offset") + F.abs(stop_index - entry_index)).alias("place"),
        )
    )
