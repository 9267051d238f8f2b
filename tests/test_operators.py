"""Tests for distributed operators, using low thresholds to exercise the large-input code paths."""

import math
import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, count

from odograph.operators import polylines
from odograph.operators.buckets import join_across_owners
from odograph.operators.clustering import refine_centroids
from odograph.operators.components import with_components
from odograph.operators.nearest import with_nearest_site
from odograph.operators.polylines import simplify
from odograph.operators.quantiles import aggregate_with_percentiles
from odograph.operators.shortest_paths import compute_grid_distances
from tests import brute_force
from tests.support import make_df, group_rows, records, rows, settings

TRIANGLE = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)]


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.mark.parametrize("accuracy", [10, 1000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(
    spark, tiny_slices, chance, accuracy
):
    groups = {
        None: [chance.gauss(0, 1) for _ in range(5000)],
        "ties": [float(chance.randrange(3)) for _ in range(700)],
        **{
            f"of {n}": [chance.random() for _ in range(n)]
            for n in (1, 2, 3, 19, 20, 21, 100)
        },
    }
    data = [(key, value) for key, values in groups.items() for value in values]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    df = make_df(spark, data, "key string, x double").repartition(5)
    aggregations = {"n": count("*")}
    result = aggregate_with_percentiles(
        df, ["key"], aggregations, "x", percentiles, accuracy
    )
    assert {row[0]: row[1:] for row in rows(result)} == {
        key: (
            len(x),
            *(sorted(x)[math.ceil(p * len(x) / 100) - 1] for p in percentiles.values()),
        )
        for key, x in groups.items()
    }


def test_connected_components_of_chain_star_and_random_edges(spark, chance):
    edges = list(pairwise(chance.sample(range(1500), 1500)))
    edges += [(2000, node) for node in range(2000, 2400)]
    edges += [
        (chance.randrange(3000, 3600), chance.randrange(3000, 3600)) for _ in range(300)
    ]
    # Use one edge per Arrow batch so that no task can traverse the whole graph at once.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        edges_df = make_df(spark, edges, "a long, b long")
        labelled_df = with_components(
            spark.range(3700), "id", edges_df, edges_at_once=1
        )
    actual = [
        {x["id"] for x in group}
        for group in group_rows(records(labelled_df), "component").values()
    ]
    assert sorted(actual, key=min) == sorted(
        brute_force.connected_components(range(3700), edges), key=min
    )


@pytest.mark.parametrize("tile_side", [3, 64])
def test_shortest_paths_can_leave_and_reenter_tiles(spark, chance, tile_side):
    cells = list(product(range(-4, 4), repeat=2))
    edges = {
        (a, b): chance.choice([1.0, 2.5, 40.0])
        for a, b in product(cells, cells)
        if 0 < math.dist(a, b) < 1.5 and chance.random() < 0.45
    }
    schema = "cell_row int, cell_col int, to_row int, to_col int, cost double"
    edges_df = make_df(
        spark, [(*a, *b, cost) for (a, b), cost in edges.items()], schema
    )
    source_df = make_df(spark, [(0, 0)], "cell_row int, cell_col int")
    expected = [
        (*cell, cost)
        for cell, cost in brute_force.shortest_path_costs((0, 0), edges).items()
    ]
    assert 30 < len(expected)
    assert rows(compute_grid_distances(edges_df, source_df, tile_side)) == sorted(
        expected
    )


@pytest.mark.parametrize("longest, corners", [(40, 1000), (200, 4), (1000, 1000)])
def test_simplify_matches_douglas_peucker_at_any_length(
    spark, chance, monkeypatch, longest, corners
):
    monkeypatch.setattr(polylines, "_MAX_CORNERS", corners)
    lines = {
        "wave": [(x / 10, math.sin(x / 15) + chance.random() / 5) for x in range(150)],
        "loop": [
            (math.cos(x * math.tau / 60), math.sin(x * math.tau / 60))
            for x in range(60)
        ],
        "straight": [(x / 10, 0.0) for x in range(90)],
        "standing": [(1.0, 1.0)] * 50,
        "ties": [(0.0, 0.0), (1.0, 1.0), (1.05, 1.0), (2.0, 0.0)],
        "single": [(0.0, 0.0)],
        "cycle": TRIANGLE * 250,
        "spiral": [
            (math.cos(2 * x) * (200 - x), math.sin(2 * x) * (200 - x))
            for x in range(200)
        ],
        "arc": [(9 * math.cos(x / 300), 9 * math.sin(x / 300)) for x in range(900)],
    }
    lines["loop"].append(lines["loop"][0])
    data = [
        (name, n, *point)
        for name, line in lines.items()
        for n, point in enumerate(line)
    ]
    points_df = make_df(
        spark, data, "name string, n int, longitude double, latitude double"
    )
    simplified_df = simplify(points_df, ["name"], ["n"], 0.1, longest)
    assert rows(simplified_df, "name", "point_no", "n", "line_points") == sorted(
        (name, point_no, index, len(line))
        for name, line in lines.items()
        for point_no, index in enumerate(
            brute_force.douglas_peucker(line, 0.1), start=1
        )
    )


def test_simplify_handles_worst_case_splits_in_few_passes(spark, monkeypatch):
    # Each split separates just one point from this cycle. Every point is retained,
    # as the reference implementation confirms on a shorter input.
    assert len(brute_force.douglas_peucker((TRIANGLE * 34)[:100], 0.1)) == 100
    original_split, passes = polylines._split, []
    monkeypatch.setattr(
        polylines, "_split", lambda *args: passes.append(1) or original_split(*args)
    )
    data = [("cycle", n, *TRIANGLE[n % 3]) for n in range(100_000)]
    points_df = make_df(
        spark, data, "name string, n int, longitude double, latitude double"
    )
    actual = rows(simplify(points_df, ["name"], ["n"], 0.1), "n", "point_no")
    assert actual == [(n, n + 1) for n in range(100_000)]
    assert len(passes) <= 2


def test_multilevel_nearest_site_search_matches_brute_force(spark, chance):
    def random_position():
        spread = chance.choice([0.001, 0.02, 0.02, 1, 80])
        return {
            axis: chance.uniform(-spread, spread) for axis in ("latitude", "longitude")
        }

    sites = [
        random_position() | {"site_id": n, "radius_m": 30.0 if n % 99 else 900.0}
        for n in range(600)
    ]
    points = [random_position() | {"id": n} for n in range(300)]
    expected = []
    for point in points:
        distances_m = [brute_force.great_circle_metres(point, site) for site in sites]
        in_geofence = any(
            distance <= site["radius_m"] for distance, site in zip(distances_m, sites)
        )
        expected.append((point["id"], distances_m.index(min(distances_m)), in_geofence))
    position_schema = "latitude double, longitude double"
    sites = make_df(spark, sites, f"site_id long, radius_m double, {position_schema}")
    result = with_nearest_site(
        make_df(spark, points, f"id long, {position_schema}"), "id", sites, 3
    )
    assert rows(result, "id", "site_id", "is_fenced") == expected


@pytest.mark.parametrize("lane_rows", [4, 512])
def test_salting_skewed_buckets_yields_each_pair_exactly_once(spark, chance, lane_rows):
    data = [
        (n, chance.choice([0, 0, 0, 1, n]), chance.choice("aaaabcd"))
        for n in range(120)
    ]
    df = make_df(spark, data, "id int, bucket int, owner string")
    pairs_df = join_across_owners(df, df, ["bucket"], "owner", lane_rows)
    ids_df = pairs_df.select(
        col("visitor.id").alias("a"), col("resident.id").alias("b")
    )
    assert rows(ids_df) == [
        (a[0], b[0]) for a in data for b in data if a[1] == b[1] and a[2] != b[2]
    ]


def test_ties_go_to_first_centroid_and_empty_cluster_keeps_its_centroid(spark):
    points_df = make_df(spark, [(0.0,), (1.0,), (2.0,)], "x double")
    assert refine_centroids(points_df, ["x"], [(0.0,), (2.0,), (9.0,)], 5) == [
        (0.5,),
        (2.0,),
        (9.0,),
    ]
