"""Tests for message decoding and metrics, using small inputs with hand-computed results.

The corrupted messages are synthetic test data.
"""

import json
import math

import pytest

from odograph import schema
from odograph.analytics import dashboard, fleet, quality
from odograph.functions.payloads import json_objects
from odograph.operators import prepare
from odograph.operators.messages import (
    check_required_fields,
    decode_events,
    decode_feed,
)
from odograph.sources.kafka import to_messages
from tests.support import (
    archive,
    at,
    evaluate_column_function,
    make_event,
    make_df,
    messages,
    records,
    rows,
)


def decode_values(spark, values):
    return records(decode_events(messages(spark, values)).select(*schema.EVENT_FIELDS))


@pytest.fixture(scope="module")
def events(spark):
    second_vehicle = {
        "vehicle_id": "V2",
        "delivery_id": "D2",
        "driver_name": "Bob",
        "latitude": 6.7,
    }
    valid_events = [
        make_event(0, speed=30.0),
        make_event(299.999999, speed=15.0),
        make_event(300, speed=14.99, status="arriving"),
        make_event(720, speed=0.0, status="delivered"),
        make_event(3599, speed=80.0, status="delayed", **second_vehicle),
        make_event(3600, speed=80.01, status=None, **second_vehicle),
        make_event(3660, speed=100.01, status="arriving", **second_vehicle),
        make_event(
            speed=9.99,
            timestamp="no fix",
            vehicle_id="V3",
            delivery_id="D3",
            latitude=6.7,
        ),
    ]
    invalid_events = [make_event(speed=x) for x in (-1.0, None, math.nan, math.inf)]
    invalid_events += [make_event(latitude=None), make_event(longitude=math.nan)]
    return prepare.enrich(prepare.clean(archive(spark, valid_events + invalid_events)))


def test_message_decodes_to_nulls_unless_single_json_object(spark):
    payload = json.dumps(make_event())
    malformed = [
        None,
        b"",
        b"\xff",
        "null",
        "7",
        payload[:-1],
        f"[{payload}]",
        f"{payload},{payload}",
    ]
    malformed += [
        f"{payload} x",
        payload.replace('"', "'"),
        payload.encode().replace(b"Ann", b"A\xffn"),
    ]
    assert decode_values(spark, malformed) == [
        dict.fromkeys(schema.EVENT_FIELDS)
    ] * len(malformed)


def test_closing_bracket_injection_decodes_to_nulls(spark):
    payload = json.dumps(make_event())
    injections = [
        f"{payload},null] junk",
        f"{payload}]",
        f'{payload},{{"_end":""}}] junk',
    ]
    assert decode_values(spark, injections) == [
        dict.fromkeys(schema.EVENT_FIELDS)
    ] * len(injections)


def test_only_standard_infinity_literals_parse_as_numbers(spark):
    literals = ["Infinity", "-Infinity", "+Infinity", "+INF", "-INF"]
    result = decode_values(
        spark, [make_event(speed=text, status="+INF") for text in literals]
    )
    expected_speeds = [math.inf, -math.inf, None, None, None]
    assert result == [
        make_event(speed=speed, status="+INF") for speed in expected_speeds
    ]


def test_quoted_object_is_null_even_when_sibling_has_duplicate_keys(spark):
    (objects,) = evaluate_column_function(
        spark, json_objects, ['[{"a":1,"a":2}, "{}"]'], "string"
    )
    assert objects == ['{"a":1,"a":2}', None]


def test_invalid_field_does_not_affect_other_fields(spark):
    values = ["6.5", "n/a", True, [6.5], {"degrees": 6.5}, None]
    result = decode_values(spark, [make_event(latitude=value) for value in values])
    assert result == [make_event(latitude=None)] * len(values)


def test_key_matching_is_case_sensitive_and_top_level_only(spark):
    event = make_event(Speed=50, device={"speed": 60})
    del event["speed"]
    assert decode_values(spark, [event]) == [make_event(speed=None)]


def test_decoding_applies_lossless_type_coercion(spark):
    (result,) = decode_values(
        spark, [make_event(vehicle_id=17, latitude=6, longitude="NaN", speed=math.inf)]
    )
    assert (result["vehicle_id"], result["latitude"], result["speed"]) == (
        "17",
        6.0,
        math.inf,
    )
    assert math.isnan(result["longitude"])


def test_required_field_check_rejects_only_null_or_unparseable_values(spark):
    input_events = [
        make_event(speed=-1, status="", latitude=999),
        make_event(timestamp="soon", driver_name=None),
    ]
    checked_df = check_required_fields(decode_events(messages(spark, input_events)))
    assert rows(checked_df, "accepted", "bad_fields") == [
        (False, "driver_name,timestamp"),
        (True, ""),
    ]


def test_kafka_records_map_to_message_schema(spark):
    kafka_schema = """
        key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
        timestampType int
    """
    messages_df = to_messages(
        make_df(spark, [(None, b"{}", "positions", 2, 40, at(0), 0)], kafka_schema)
    )
    assert messages_df.schema == schema.MESSAGE_SCHEMA
    assert rows(messages_df, *schema.ARRIVAL_ORDER) == [(at(0), 2, 40)]


def test_select_tracking_columns_fills_missing_columns(spark):
    input_df = make_df(
        spark, [("V1", 20, "gps_update")], "vehicle_id string, speed int, extra string"
    )
    non_null_fields = {"vehicle_id": "V1", "speed": 20.0, "delay_flag": False}
    assert records(prepare.select_tracking_columns(input_df)) == [
        dict.fromkeys(schema.TRACKING_FIELDS) | non_null_fields
    ]


def test_vehicle_performance(events):
    columns = (
        "vehicle_id",
        "total_updates",
        "avg_speed",
        "avg_eta",
        "delay_percentage",
    )
    assert rows(fleet.vehicle_performance(events), *columns) == [
        ("V1", 4, 15.0, 83.36, 50.0),
        ("V2", 3, 86.67, 17.5, 0.0),
        ("V3", 1, 9.99, 150.15, 100.0),
    ]


def test_delay_comparison(events):
    assert rows(fleet.delay_comparison(events)) == [
        (False, 5, 61.0, 40.5, 80.0, 18.75),
        (True, 3, 8.33, 125.11, 9.99, 100.07),
    ]


def test_status_transitions_exclude_null_previous_status(events):
    assert rows(fleet.status_transitions(events)) == [
        ("arriving", "delivered", 1),
        ("delayed", None, 1),
        ("in_transit", "arriving", 1),
        ("in_transit", "in_transit", 1),
    ]


def test_safety_thresholds_are_exclusive(events):
    assert rows(fleet.safety(events)) == [(2, 2, 41.25, 100.01, 1)]


def test_spatial_spread(events):
    assert rows(fleet.spatial_spread(events)) == [(6.6, 3.3, 0.2, 0.0, 0.1069, 0.0)]


def test_unparseable_timestamps_are_grouped_under_null_hour(events):
    assert rows(fleet.hourly(events)) == [
        (None, 1, 9.99, 1),
        (8, 5, 28.0, 2),
        (9, 2, 90.01, 0),
    ]


def test_windows_are_start_inclusive_and_end_exclusive(events):
    counts = rows(
        fleet.window_counts(prepare.with_valid_event_time(events)),
        "window_start",
        "delivery_count",
    )
    assert counts == [
        (at(0), 2),
        (at(300), 1),
        (at(600), 1),
        (at(3300), 1),
        (at(3600), 2),
    ]


def test_dashboard_buffer_excludes_malformed_messages(spark):
    messages_df = messages(
        spark, [make_event(speed=speed) for speed in range(5)] + ["cut off {"] * 10
    )
    assert rows(dashboard.build_event_buffer(messages_df, size=3), "speed") == [
        (2,),
        (3,),
        (4,),
    ]


def test_dashboard_uses_delay_flag_from_payload(spark):
    input_events = [make_event(speed=90, delay_flag=True)] * 2 + [
        make_event(speed="5", delay_flag=False)
    ]
    feed_df = decode_feed(
        messages(spark, input_events + [make_event(delay_flag="true")])
    )
    assert rows(dashboard.delay_shares(feed_df)) == [
        ("Delayed", 2, 2 / 3),
        ("On Time", 1, 1 / 3),
    ]


def test_most_common_status_breaks_ties_alphabetically(spark):
    input_events = [make_event(status=x) for x in ("b", "a", None, None)] + [
        make_event(status="b", speed=None)
    ]
    metrics_df = dashboard.key_metrics(decode_feed(messages(spark, input_events)))
    assert rows(metrics_df) == [(5, 4, 30.0, 1, 0, 0.0, "a", 1)]


def test_histogram_has_one_bin_when_speeds_are_identical(spark):
    feed_df = decode_feed(messages(spark, [make_event(), make_event()]))
    assert rows(dashboard.speed_histogram(feed_df)) == [(0, 30.0, 30.0, 2, 30.0)]


@pytest.mark.parametrize("stuck", [1, 1000])
def test_duplicate_counts_are_consistent_with_and_without_hot_key(
    spark, tiny_slices, stuck
):
    input_events = [
        make_event(speed=1.0),
        make_event(timestamp="2025-03-03 08:00:00"),
        *[make_event(3600, speed=math.nan, status=None)] * 2,
        make_event(timestamp="", driver_name=None),
        make_event(timestamp="", driver_name=""),
        *[make_event(vehicle_id=None)] * 2,
        *[make_event(timestamp=None)] * 2,
        *[make_event()] * stuck,
    ]
    archive_df = archive(spark, input_events)
    deduplicated_df = quality.deduplicate(
        archive_df.union(archive_df.filter("event_id IN (3, 7)"))
    )
    assert rows(
        deduplicated_df, "event_id", "driver_name", "copies", "conflicting"
    ) == [
        (1, "Ann", stuck + 1, True),
        (2, "Ann", 1, False),
        (3, "Ann", 3, False),
        (5, None, 2, True),
        (7, "Ann", 2, False),
        *((event_id, "Ann", 1, False) for event_id in (8, 9, 10)),
    ]
