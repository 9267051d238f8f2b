"""Tests that the models outperform simple baselines on holdout data without data leakage."""

import math
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from odograph.functions import times
from odograph.models import missing_status, next_delay, remaining_time
from odograph.models.common_routes import (
    _find_candidate_pairs,
    _explode_rare_cells,
    discover_routes,
)
from odograph.models.driver_styles import PROFILE_METRICS, segment_drivers
from odograph.models.tracker_anomalies import score_vehicle_days
from odograph.models.volume_forecast import forecast_week
from odograph.plans import models, sql
from odograph.plans.inputs import read_timed_events, timed_points
from odograph.plans.models import HOLDOUT
from odograph.schema import STATUSES
from odograph.storage import Workspace
from tests.support import (
    archive,
    assert_same_rows,
    at,
    make_event,
    make_df,
    rows,
    run_sql,
    select,
    make_timed_archive,
)

WAIT_TIMES_SQL = """
    SELECT report.event_id, report.event_time, confirmation.event_time AS known_at,
        (epoch_us(known_at) - epoch_us(report.event_time)) / 6e7 AS outcome
    FROM (SELECT * FROM timed WHERE status IS DISTINCT FROM 'delivered') AS report
    ASOF JOIN (SELECT * FROM timed WHERE status = 'delivered') AS confirmation
        ON report.delivery_id = confirmation.delivery_id
        AND report.event_time < confirmation.event_time
    WHERE outcome <= 120
"""
NEXT_DELAYS_SQL = """
    SELECT event_id, event_time, lead(event_time) OVER track AS known_at,
        lead(delay_flag) OVER track AS outcome
    FROM (
        SELECT DISTINCT ON (vehicle_id, delivery_id, event_time) * FROM timed
        WHERE vehicle_id IS NOT NULL AND delivery_id IS NOT NULL ORDER BY event_id
    )
    WINDOW track AS (PARTITION BY vehicle_id, delivery_id ORDER BY event_time)
    QUALIFY known_at <= event_time + INTERVAL 5 MINUTE
"""
KNOWN_STATUSES_SQL = f"""
    SELECT event_id, event_time, event_time AS known_at,
        CASE WHEN status IN {STATUSES} THEN status END AS outcome
    FROM timed
"""
ZONE_HOURS_SQL = """
    SELECT floor(latitude * 20)::INT AS zone_row, floor(longitude * 20)::INT AS zone_col,
        date_trunc('hour', event_time) AS hour_start, count(*) AS events
    FROM timed_points GROUP BY ALL
"""


def training_outcomes(query, data_dir):
    return [
        row["outcome"] for row in select(query, data_dir) if row["known_at"] < HOLDOUT
    ]


def zone_history(data_dir):
    """Return hourly event counts per zone, and zone totals for the two weeks before the holdout."""
    hourly_counts = {
        tuple(row.values())[:3]: row["events"]
        for row in select(ZONE_HOURS_SQL, data_dir)
    }
    zone_totals = {}
    for (*zone, hour), event_count in hourly_counts.items():
        if HOLDOUT - 2 * times.WEEK <= hour < HOLDOUT:
            zone_totals[tuple(zone)] = zone_totals.get(tuple(zone), 0) + event_count
    return hourly_counts, zone_totals


def test_saved_model_predicts_arrival_from_similar_completed_deliveries(
    spark, tmp_path
):
    status_timeline = {0: "in_transit", 600: "arriving", 780: "delivered"}
    completed = [
        make_event(t, delivery_id=f"D{n}", status=status)
        for n in range(5)
        for t, status in status_timeline.items()
    ]
    in_progress = [event | {"delivery_id": "open"} for event in completed[:2]]
    events_df = make_timed_archive(spark, completed + in_progress)
    remaining_time.train(remaining_time.examples(events_df)).save(
        str(tmp_path / "model")
    )
    predictions_df = remaining_time.predict_arrivals(
        PipelineModel.load(str(tmp_path / "model")), events_df
    )
    assert rows(predictions_df, "delivery_id", "expected_time") == [("open", at(780))]


@pytest.mark.parametrize("model", [remaining_time, next_delay])
def test_features_do_not_leak_future_events(spark, odd_dir, model):
    events_df = read_timed_events(spark, odd_dir)
    pre_holdout_df = model.examples(
        events_df.where(col("event_time") < times.timestamp_literal(HOLDOUT))
    )
    assert set(rows(pre_holdout_df)) < set(rows(model.examples(events_df)))


def test_status_imputation_does_not_leak_holdout_labels(spark, odd_dir):
    events_df = read_timed_events(spark, odd_dir)
    masked_status = when(
        col("event_time") < times.timestamp_literal(HOLDOUT), col("status")
    )
    masked_backtest_df = missing_status.backtest(
        events_df.withColumn("status", masked_status), HOLDOUT
    )
    full_backtest_df = missing_status.backtest(events_df, HOLDOUT)
    assert_same_rows(
        masked_backtest_df.drop("known_status"), full_backtest_df.drop("known_status")
    )


def test_forecast_does_not_leak_holdout_week(spark, odd_dir):
    points_df = timed_points(spark, odd_dir)
    without_holdout_df = forecast_week(
        points_df.where(col("event_time") < times.timestamp_literal(HOLDOUT)), HOLDOUT
    )
    with_holdout_df = forecast_week(points_df, HOLDOUT)
    assert_same_rows(
        without_holdout_df.drop("actual_events"), with_holdout_df.drop("actual_events")
    )


def test_driver_segments_have_lower_inertia_than_speed_terciles(spark, large_dir):
    segments_pdf = models.driver_style_segments(spark, large_dir).toArrow().to_pandas()
    features = segments_pdf[list(PROFILE_METRICS)]
    z_scores = (features - features.mean()) / features.std()

    def compute_inertia(labels):
        return (
            ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    speed_terciles = (
        (segments_pdf.avg_speed.rank(method="first") - 1) * 3 // len(segments_pdf)
    )
    assert compute_inertia(segments_pdf.segment) <= 0.95 * compute_inertia(
        speed_terciles
    )
    assert list(
        segments_pdf.groupby("segment").avg_speed.mean().sort_values().index
    ) == [1, 2, 3]


def test_two_distinct_driver_profiles_produce_two_segments(spark):
    speed_by_driver = {"Ann": 90.0, "Bob": 5.0, "Cyd": 90.0, None: 40.0}
    events = [
        make_event(driver_name=name, speed=speed)
        for name, speed in speed_by_driver.items()
    ] * 20
    segments_df = segment_drivers(
        archive(spark, events + [make_event(driver_name="Dee")] * 19)
    )
    assert rows(segments_df) == [
        ("Ann", 20, 90.0, 1.0, 0.0, 2),
        ("Bob", 20, 5.0, 0.0, 1.0, 1),
        ("Cyd", 20, 90.0, 1.0, 0.0, 2),
    ]


def test_injected_tracker_faults_are_detected_and_classified(spark):
    rng = random.Random(5)
    faulty_trackers = {
        "frozen_positions": lambda n: {"latitude": 6.5},
        "jumps": lambda n: {"longitude": 3.3 + n % 2},
        "bad_speeds": lambda n: {"speed": -1.0} if n % 3 else {},
    }

    def generate_noise(n):
        return {"speed": None} if rng.random() < 0.02 else {}

    healthy_trackers = {f"V{i}": generate_noise for i in range(60)}
    events = [
        make_event(30 * n, vehicle_id=vehicle_id, latitude=6.5 + 0.00225 * n)
        | get_overrides(n)
        for vehicle_id, get_overrides in (faulty_trackers | healthy_trackers).items()
        for n in range(60)
    ]
    anomalies_df = score_vehicle_days(archive(spark, events)).where("is_anomalous")
    assert rows(anomalies_df, "vehicle_id", "main_symptom") == sorted(
        zip(faulty_trackers, faulty_trackers)
    )


def test_unparseable_timestamps_and_wrong_dates_are_detected_without_dropping_events(
    spark,
):
    timestamp_overrides = {
        "unreadable_times": lambda n: {"timestamp": "no fix"},
        "wrong_dates": lambda n: {"timestamp": f"1970-01-01T00:{n:02}:00"},
        **{f"V{i}": lambda n: {} if n else {"timestamp": None} for i in range(60)},
    }
    events = [
        make_event(60 * n, vehicle_id=vehicle_id, latitude=6.5 + 0.0045 * n)
        | get_overrides(n)
        for vehicle_id, get_overrides in timestamp_overrides.items()
        for n in range(60)
    ]
    scored_df = score_vehicle_days(archive(spark, events))
    assert sum(count for (count,) in rows(scored_df, "events")) == len(events)
    anomalies = rows(scored_df.where("is_anomalous"), "vehicle_id", "main_symptom")
    assert anomalies == [("unreadable_times",) * 2, ("wrong_dates",) * 2]


def make_track(delivery_id, longitudes):
    latitudes = (6.505 + 0.01 * n for n in range(len(longitudes)))
    return [
        make_event(
            60 * n, delivery_id=delivery_id, latitude=latitude, longitude=longitude
        )
        for n, (latitude, longitude) in enumerate(zip(latitudes, longitudes))
    ]


def discover_routes_with_shared_endpoints(spark, corridor_longitudes):
    tracks = (
        make_track(f"D{n}", [3.305, *[lon] * 8, 3.305])
        for n, lon in enumerate(corridor_longitudes)
    )
    return discover_routes(
        make_timed_archive(spark, [event for track in tracks for event in track])
    )


def test_two_corridors_with_shared_endpoints_form_two_routes(spark):
    routes_df = discover_routes_with_shared_endpoints(spark, [3.255] * 4 + [3.355] * 3)
    assert [
        row[1:] for row in rows(routes_df, "delivery_id", "route_id", "similarity")
    ] == [
        *[("216,110>219,110#1", 1.0)] * 4,
        *[("216,110>219,110#2", 1.0)] * 3,
    ]


def test_dissimilar_tracks_with_shared_endpoints_form_no_route(spark):
    routes_df = discover_routes_with_shared_endpoints(
        spark, [3.255, 3.355, 3.405, 3.455]
    )
    assert rows(routes_df, "route_id", "is_stray") == [(None, False)] * 4


def test_injected_detour_is_flagged_as_route_deviation(spark):
    events = [
        event for n in range(5) for event in make_track(f"usual {n}", [3.305] * 10)
    ]
    events += make_track("detour", [3.305] + [3.355] * 8 + [3.305]) + make_track(
        "alone", [3.455] * 10
    )
    routes_df = discover_routes(make_timed_archive(spark, events))
    assert rows(routes_df, "delivery_id", "route_deliveries", "is_stray") == [
        ("alone", None, False),
        ("detour", 6, True),
        *((f"usual {n}", 6, False) for n in range(5)),
    ]


def test_unmatched_tracks_cannot_join_or_form_a_route(spark):
    rng = random.Random(2)
    corridor_longitudes = [3.255, 3.355, 3.405, 3.455, 3.505]
    tracks = {
        f"D{n}": [3.305, *rng.choices(corridor_longitudes, k=8), 3.305]
        for n in range(300)
    }
    events = [
        event
        for delivery_id, track in tracks.items()
        for event in make_track(delivery_id, track)
    ]
    result = rows(
        discover_routes(make_timed_archive(spark, events)), "delivery_id", "similarity"
    )
    cells_by_delivery = {
        delivery_id: set(enumerate(track)) for delivery_id, track in tracks.items()
    }
    prototypes = [
        cells_by_delivery[delivery_id]
        for delivery_id, similarity in result
        if similarity == 1
    ]
    unmatched = [
        cells_by_delivery[delivery_id]
        for delivery_id, similarity in result
        if (similarity or 0) < 0.5
    ]

    def count_similar(cells, candidates):
        return sum(
            2 * len(cells & candidate) >= len(cells | candidate)
            for candidate in candidates
        )

    assert len(result) == len(tracks) and prototypes and unmatched
    assert sum(count_similar(cells, prototypes) for cells in unmatched) == 0
    assert max(count_similar(cells, unmatched) for cells in unmatched) < 3


def test_identical_tracks_are_deduplicated_for_search_but_all_counted(
    spark, monkeypatch
):
    original_store, row_counts = Workspace.store, []

    def store_and_count(*args):
        stored_df = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_count)
    straight = [3.305] * 10
    detour = [3.305] * 4 + [3.315] + [3.305] * 5
    tracks = [straight] * 400 + [detour] * 100
    events = [
        event for n, track in enumerate(tracks) for event in make_track(f"D{n}", track)
    ]
    routes_df = discover_routes(make_timed_archive(spark, events))
    mean_similarity = pytest.approx((400 + 100 * 9 / 11) / 500)
    assert rows(routes_df, "similarity", "route_deliveries", "route_similarity") == [
        *[(9 / 11, 500, mean_similarity)] * 100,
        *[(1.0, 500, mean_similarity)] * 400,
    ]
    assert sum(row_counts) < 2 * len(tracks)


@pytest.mark.parametrize("min_similarity", [0.3, 0.5, 0.7])
def test_candidate_search_has_full_recall_and_few_false_positives(
    spark, min_similarity
):
    rng = random.Random(3)
    cell_sets = [set(rng.sample(range(20), rng.randint(4, 12))) for _ in range(200)]
    # These cell sets are large enough to set nearly every bit of a bitmap.
    cell_sets += [set(range(start, start + 900)) for start in (100, 200, 400)]
    shapes_df = make_df(
        spark,
        [(n, "a>b", sorted(cells)) for n, cells in enumerate(cell_sets)],
        "shape long, ends string, cells array<long>",
    )
    rare_cells_df = _explode_rare_cells(shapes_df, min_similarity)
    candidate_pairs = set(
        rows(_find_candidate_pairs(rare_cells_df, rare_cells_df, min_similarity))
    )
    similar_pairs = {
        (n, m)
        for (n, left), (m, right) in permutations(enumerate(cell_sets), 2)
        if len(left & right) / len(left | right) >= min_similarity
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        similar_pairs
    )
