import json
import math
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_seconds

from odograph.functions import geo, payloads, speeds, times
from odograph.functions.columns import is_finite, round_half_up
from tests.support import evaluate_column_function, make_df

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)

_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats() | st.text('a",:{}\\ 1\né')
)
_VALUES = (
    _SCALARS | st.lists(_SCALARS, max_size=2) | st.dictionaries(st.just("k"), _SCALARS)
)
JSON_OBJECTS = st.dictionaries(st.text('a",:{}\\ 1', max_size=5), _VALUES, max_size=5)


@pytest.fixture(params=["UTC", "far"])
def any_time_zone(request):
    if request.param == "far":
        request.getfixturevalue("far_time_zone")


def test_parses_supported_timestamp_formats(spark, any_time_zone):
    expected = {
        "2025-03-03T12:00:00": NOON,
        "2025-03-03 12:00:00": NOON,
        "2025-03-03T12:00:00.000Z": NOON,
        "2025-03-03T13:00:00+01:00": NOON,
        "2025-03-03T08:30:00-03:30": NOON,
        "2025-03-03T12:00:00.5": NOON + timedelta(seconds=0.5),
        "2025-03-03T12:00:00.000001": NOON + times.MICROSECOND,
    }
    assert evaluate_column_function(
        spark, times.parse_event_time, expected, "string"
    ) == list(expected.values())


def test_unparseable_timestamps_are_null(spark):
    out_of_range = ["2025-02-30T12:00:00", "2025-03-03T25:00:00", "0000-00-00T00:00:00"]
    inputs = [None, "", "now", "2025", "1741003200", "03/03/2025 12:00", *out_of_range]
    assert set(
        evaluate_column_function(spark, times.parse_event_time, inputs, "string")
    ) == {None}


def test_normalizes_alternate_timestamp_formats(spark, any_time_zone):
    inputs = ["1741003200", "04/03/2025 12:00", "no fix", None]
    expected = ["2025-03-03 12:00:00", "2025-03-04 12:00:00", "no fix", None]
    assert (
        evaluate_column_function(spark, times.respelled_time, inputs, "string")
        == expected
    )


def test_time_parts_round_down_before_epoch(spark, any_time_zone):
    def extract_time_parts(time_col):
        bucket = times.time_bucket_index(time_col, times.HOUR)
        minute = times.floor_time(time_col, times.MINUTE)
        return struct(
            times.utc_date(time_col),
            times.utc_hour(time_col),
            bucket,
            unix_seconds(minute),
        )

    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    (result,) = evaluate_column_function(
        spark, extract_time_parts, [timestamp], "timestamp"
    )
    assert list(result.values()) == [date(1969, 12, 31), 23, -1, -60]


def test_is_finite_rejects_null_nan_and_infinity(spark):
    numbers = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate_column_function(spark, is_finite, numbers, "double")
        == [True, True] + [False] * 4
    )


def test_delay_flag_uses_exclusive_threshold_and_is_never_null(spark):
    flags = evaluate_column_function(
        spark, speeds.is_delayed, [0.0, 14.99, 15.0, None], "double"
    )
    assert flags == [True, True, False, False]


def test_eta_minutes(spark):
    estimates = evaluate_column_function(
        spark, speeds.eta_minutes, [30.0, 32.0, 14.99, 0.0, -0.0, None], "double"
    )
    assert estimates == [50.0, 46.88, 100.07, None, None, None]
    assert evaluate_column_function(
        spark, lambda x: speeds.eta_minutes(x, 10), [30.0], "double"
    ) == [20.0]


def test_round_half_up_matches_spark_round(spark):
    rng = random.Random(0)
    numbers = [thousandths / 1000 for thousandths in range(-2000, 20_000)]
    numbers += [rng.random() * 10 ** rng.randrange(-3, 18) for _ in range(20_000)]
    numbers += [None, math.inf, 1e308]
    actual = evaluate_column_function(
        spark, lambda x: round_half_up(x, 2), numbers, "double"
    )
    assert actual == evaluate_column_function(
        spark, lambda x: F.round(x, 2), numbers, "double"
    )


def test_great_circle_distances(spark):
    km_per_degree = geo.EARTH_RADIUS_KM * math.pi / 180
    expected = {
        (6.5, 3.3, 6.5, 3.3): 0,
        (6.0, 3.3, 7.0, 3.3): km_per_degree,
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (89.5, 0.0, 89.5, 180.0): km_per_degree,
        (8.0, 10.0, -8.0, -170.0): 180 * km_per_degree,
        (None, 3.3, 6.5, 3.3): None,
    }
    endpoints_df = make_df(spark, expected, "a double, b double, c double, d double")
    distances = [
        row[0] for row in endpoints_df.select(geo.great_circle_km(*"abcd")).collect()
    ]
    assert distances == pytest.approx(list(expected.values()))


def test_grid_index_floors_negative_coordinates(spark):
    indexes = evaluate_column_function(
        spark, lambda x: geo.grid_index(x, 100), [6.509, 0.0, -0.001], "double"
    )
    assert indexes == [650, 0, -1]


def test_lenient_number_parsing(spark):
    inputs = [
        "12.5",
        " 3 ",
        "-1e2",
        "12,5",
        "n/a",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        None,
    ]
    assert (
        evaluate_column_function(spark, payloads.lenient_number, inputs, "string")
        == [12.5, 3, -100] + [None] * 8
    )


def test_json_objects_preserves_array_positions(spark):
    expected = {
        '{"a": 1}': ['{"a": 1}'],
        ' [{"a":1}, null, 3, "{}", [{}], {}]': [
            '{"a":1}',
            None,
            None,
            None,
            None,
            "{}",
        ],
        "[]": [],
        '[{"a": 1}': None,
        "[{}] [{}]": None,
        "{} {}": None,
        '"text"': None,
    }
    assert evaluate_column_function(
        spark, payloads.json_objects, expected, "string"
    ) == list(expected.values())


def test_json_outline_replaces_values_with_placeholders(spark):
    inputs = [
        r'{"a": "x\"é", "b": -12.5, "c": null}',
        '{"a": "other", "b": 1, "c": null}',
    ]
    outlines = evaluate_column_function(spark, payloads.json_outline, inputs, "string")
    assert set(outlines) == {'{"a": "", "b": 1, "c": null}'}


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(objects=st.lists(JSON_OBJECTS, min_size=10, max_size=20))
def test_json_outline_preserves_keys_types_and_syntax_errors(spark, objects):
    def infer_field_types(text):
        try:
            return {
                key: type(value)
                for key, value in json.loads(text, parse_int=float).items()
            }
        except (ValueError, AttributeError):
            return None

    valid_json = [json.dumps(item) for item in objects]
    inputs = valid_json + [
        text[:i] + text[i + 1 :] for text in valid_json for i in range(len(text))
    ]
    outlines = evaluate_column_function(spark, payloads.json_outline, inputs, "string")
    assert list(map(infer_field_types, outlines)) == list(
        map(infer_field_types, inputs)
    )
