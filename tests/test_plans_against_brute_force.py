"""Compare plans with no SQL equivalent against pure-Python references on rows prepared by DuckDB."""

import json
import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, pairwise, permutations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, when

from odograph.analytics.dropoffs import STOPS_PER_TASK_CONF_KEY, plan_tours
from odograph.analytics.places import site_visits
from odograph.operators.tours import tour_plan
from odograph.plans import estimates, loads, places
from odograph.schema import EVENT_FIELDS, SITE_SCHEMA
from tests import brute_force
from tests.support import (
    at,
    make_event,
    make_df,
    group_rows,
    records,
    rows,
    select,
    settings,
    make_timed_archive,
)

ORDER_BY_EVENT_TIME = "ORDER BY event_time, event_id"
ORDER_BY_ARRIVAL_TIME = "ORDER BY kafka_time, kafka_partition, kafka_offset"


def grid_cell(row, cells_per_degree):
    return math.floor(row["latitude"] * cells_per_degree), math.floor(
        row["longitude"] * cells_per_degree
    )


def kafka_position(row):
    return row["kafka_partition"], row["kafka_offset"]


def non_null_values(items, column):
    return [item[column] for item in items if item[column] is not None]


def assert_approx_distinct_count(estimate, items, column):
    exact = len(set(non_null_values(items, column)))
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def expected_hubs(data_dir):
    query = "SELECT DISTINCT latitude, longitude FROM points WHERE status = 'delivered'"
    zones = group_rows(select(query, data_dir), lambda x: grid_cell(x, 20))
    zones = {
        zone: [tuple(x.values()) for x in members] for zone, members in zones.items()
    }
    dropoffs = [point for members in zones.values() for point in members]
    top_zones = sorted(zones, key=lambda zone: (-len(zones[zone]), zone))[:8]
    centroids = [brute_force.centroid(zones[zone]) for zone in top_zones]
    for _ in range(10):
        clusters = brute_force.assign_clusters(dropoffs, centroids)
        centroids = [
            brute_force.centroid(x) or centroid
            for x, centroid in zip(clusters, centroids)
        ]
    cluster_sizes = map(len, brute_force.assign_clusters(dropoffs, centroids))
    return [
        {
            "hub_no": hub_no,
            "latitude": centroid[0],
            "longitude": centroid[1],
            "points": size,
        }
        for hub_no, (centroid, size) in enumerate(
            zip(centroids, cluster_sizes), start=1
        )
    ]


def expected_visits(data_dir, sites, key):
    query = (
        f"SELECT * FROM timed_points WHERE vehicle_id IS NOT NULL {ORDER_BY_EVENT_TIME}"
    )
    events_by_vehicle = group_rows(select(query, data_dir), "vehicle_id")
    expected = []
    for site, (vehicle_id, events) in product(sites, events_by_vehicle.items()):
        visits, was_outside = [], True
        for event in events:
            event_time = event["event_time"]
            is_inside = brute_force.great_circle_metres(event, site) <= site["radius_m"]
            if is_inside and (
                was_outside or event_time - visits[-1][-1] > timedelta(minutes=5)
            ):
                visits.append([])
            if is_inside:
                visits[-1].append(event_time)
            was_outside = not is_inside
        expected += [
            (site[key], vehicle_id, x[0], x[-1], len(x), (x[-1] - x[0]).total_seconds())
            for x in visits
        ]
    return sorted(expected)


def test_reentering_a_site_starts_a_new_visit(spark):
    latitudes = [6.5, 6.5, 6.51, 6.52, 6.51, 6.5]
    events = make_timed_archive(
        spark, [make_event(40 * n, latitude=x) for n, x in enumerate(latitudes)]
    )
    depot_df = make_df(spark, [(1, "depot", 6.5, 3.3, 500.0)], SITE_SCHEMA)
    visits = rows(
        site_visits(events, depot_df, "site_id"), "start_time", "end_time", "events"
    )
    assert visits == [(at(0), at(40), 2), (at(200), at(200), 1)]


def assert_valid_tour(tour_rows, stops):
    """Validate one planned tour's rows against ``stops``, its events in driven order."""

    def length_km(route):
        return (
            sum(brute_force.great_circle_metres(a, b) for a, b in pairwise(route))
            / 1000
        )

    driven_to_planned = {x["driven_no"]: x["planned_no"] for x in tour_rows}
    assert (
        sorted(driven_to_planned)
        == sorted(driven_to_planned.values())
        == list(range(1, len(stops) + 1))
    )
    plan = [
        stops[driven_no - 1]
        for driven_no in sorted(driven_to_planned, key=driven_to_planned.get)
    ]
    ((driven_km, planned_km),) = {(x["driven_km"], x["planned_km"]) for x in tour_rows}
    assert (driven_km, planned_km) == pytest.approx(
        (length_km(stops), length_km(plan)), abs=1e-6
    )
    assert driven_to_planned[1] == 1 and planned_km <= driven_km
    if len(stops) <= 8:
        candidates = ([stops[0], *rest] for rest in permutations(stops[1:]))
    else:
        segments = combinations(range(1, len(plan) + 1), 2)
        candidates = (plan[:a] + plan[a:b][::-1] + plan[b:] for a, b in segments)
    assert planned_km <= min(map(length_km, candidates)) + 0.001


@pytest.mark.parametrize("size", [8, 9, 60])
def test_plans_valid_tour_for_random_stops(spark, size):
    rng = random.Random(size)
    stops = [
        make_event(n, delivery_id=f"D{n}", status="delivered")
        | {"latitude": rng.uniform(6.4, 6.7), "longitude": rng.uniform(3.2, 3.5)}
        for n in range(size)
    ]
    assert_valid_tour(records(plan_tours(make_timed_archive(spark, stops))), stops)


def test_plans_valid_long_tours_within_stops_per_task_limit(
    spark, monkeypatch, tiny_slices
):
    def bounded_plan(latitudes, longitudes):
        size_error = raise_error("a long tour went whole to one task")
        return tour_plan(
            when(F.size(latitudes) > 12, size_error).otherwise(latitudes), longitudes
        )

    monkeypatch.setattr("odograph.analytics.dropoffs.tour_plan", bounded_plan)
    rng = random.Random(3)
    tours = {
        "Ann": (60, 0.3),
        "Bob": (37, 0.3),
        "Cyd": (13, 0.3),
        "Dee": (12, 0.3),
        "Eve": (30, 0),
    }
    stops = [
        make_event(n, driver_name=name, delivery_id=f"D{n}", status="delivered")
        | {
            "latitude": 6.4 + rng.uniform(0, width),
            "longitude": 3.2 + rng.uniform(0, width),
        }
        for name, (size, width) in tours.items()
        for n in range(size)
    ]
    with settings(spark, {STOPS_PER_TASK_CONF_KEY: "12"}):
        result = records(
            plan_tours(make_timed_archive(spark, stops)).sort(
                "driver_name", "driven_no"
            )
        )
    assert [row["event_id"] for row in result] == list(range(1, len(stops) + 1))
    for name, driver_stops in group_rows(stops, "driver_name").items():
        assert_valid_tour(group_rows(result, "driver_name")[name], driver_stops)


def test_approx_dominant_ids(spark, data_dir):
    events = select(
        "SELECT vehicle_id, delivery_id, driver_name FROM gps_events", data_dir
    )
    counts = Counter(
        pair for event in events for pair in event.items() if pair[1] is not None
    )
    actual = rows(estimates.approx_dominant_ids(spark, data_dir))
    heavy_hitters = {
        pair for pair, count in counts.items() if count > 0.01 * len(events)
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for field, value, estimate, total in actual:
        assert total == len(events)
        assert counts[field, value] >= 0.005 * total
        assert abs(estimate - counts[field, value]) <= math.ceil(0.001 * total)
