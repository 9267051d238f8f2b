"""Generate small tables of edge-case rows. All names, IDs and malformed messages are synthetic.

The data is skewed: one vehicle produces a third of the events. Times and speeds often fall exactly
on a threshold, and some vehicles operate at the antimeridian, at a pole or south-west of (0, 0).
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone

from odograph.schema import EVENT_FIELDS, MEASUREMENT_FIELDS

_DEPOTS = [(6.5, 3.3)] * 5 + [
    (6.56, 3.36),
    (-0.001, -0.001),
    (10.0, 179.9999),
    (89.9999, 20.0),
]
_DRIVERS = ["Ann", "Ann", "ANN", " Ann"]
_DRIVERS += ["Zo\u00eb", "Zoe\u0308", 'Bo "B"\nRay', "\U0001f69a", "\uff21"]
_EVENT_GAP_SECONDS = [
    0,
    0.000001,
    20,
    30,
    30,
    30,
    45.5,
    60,
    60,
    60,
    300,
    300.000001,
    600,
    900,
    1800,
    1801,
]
_SPEEDS = [
    0.0,
    0.0,
    3.3,
    9.99,
    10.0,
    14.99,
    15.0,
    32.0,
    47.25,
    80.0,
    80.01,
    95.0,
    100.0,
    100.01,
]
_EDGE_CASE_VALUES = {
    "vehicle_id": [None, "", "v1", "V1 "],
    "delivery_id": [None, "", "D0", "D0"],
    "driver_name": [None, "", "x" * 5000],
    "latitude": [None, math.nan, math.inf, 91.0, 3e9],
    "longitude": [None, math.nan, -181.0, -3.3],
    "speed": [None, math.nan, math.inf, -math.inf, -1.0, 900.0],
    "status": [None, None, "", "DELIVERED", "delivered", "a>b", "N/A"],
    "timestamp": [
        None,
        "",
        "no fix",
        "2025-02-30T10:00:00",
        "2025-03-16T24:00:00",
        "16/03/2025 10:00",
        "1742119200",
        "1970-01-01T00:00:07",
        "1970-01-01T00:10:00+01:00",
        "2026-03-16T10:00:00",
    ],
}
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"[]",
    b"7",
    b"hello",
    b"\xff\xfe{}",
    b'{"speed": 1',
]
_EDGE_CASE_NUMBERS = ["12.5", "n/a", "", "12,5", "NaN", True, [1], {"kmh": 1}, 40]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    archived, live, dashboard = (
        _generate_reports(rng, num_trips) for num_trips in (150, 70, 150)
    )
    event_ids = rng.sample(range(10 * len(archived)), len(archived))
    tracking_events = [
        fields for _, fields in dashboard[:300] + dashboard[:20] + live[:60]
    ]
    return {
        "gps_events": [
            {"event_id": event_id} | fields
            for event_id, (_, fields) in zip(event_ids, archived)
        ],
        "gps_updates": _generate_messages(rng, live),
        "dashboard_stream": _generate_messages(
            rng, [(t, x | _generate_feed_fields(rng)) for t, x in dashboard]
        ),
        "vehicle_tracking": [
            fields | {"delay_flag": rng.random() < 0.3, "eta_minutes": math.nan}
            for fields in tracking_events
            if all(fields[name] is not None for name in MEASUREMENT_FIELDS)
        ],
        "api_responses": _generate_responses(rng, [fields for _, fields in live]),
        "sites": _generate_sites(rng),
    }


def _generate_sites(rng: random.Random) -> list[dict]:
    """Generate geofences near all but the polar depot. Some share coordinates or are invalid."""
    sites = []
    for site_id in rng.sample(range(1000), 150):
        latitude, longitude = rng.choice(_DEPOTS[:-1])
        site = {
            "site_id": site_id,
            "kind": rng.choice(["customer"] * 9 + ["depot", "Customer", None]),
            "latitude": round(latitude + rng.uniform(-0.02, 0.02), 6),
            "longitude": round(
                (longitude + rng.uniform(-0.02, 0.02) + 180) % 360 - 180, 6
            ),
            "radius_m": rng.choice(
                [15.0, 120.0] * 9 + [900.0, 0.0, None, math.nan, math.inf]
            ),
        }
        if sites and rng.random() < 0.1:
            site |= {axis: sites[-1][axis] for axis in ("latitude", "longitude")}
        elif rng.random() < 0.05:
            site["latitude"] = rng.choice(_EDGE_CASE_VALUES["latitude"])
        sites.append(site)
    return sites


def _generate_reports(
    rng: random.Random, num_trips: int
) -> list[tuple[datetime, dict]]:
    """Generate (send time, event) pairs."""
    reports = []
    for trip_index in range(num_trips):
        sent_at = datetime(2025, 3, rng.choice([3, 9, 10, 16, 16, 17]), 23, tzinfo=UTC)
        sent_at += timedelta(minutes=rng.randrange(90))
        latitude, longitude = rng.choice(_DEPOTS)
        trip_fields = {
            "vehicle_id": "V0" if trip_index % 3 == 0 else f"V{rng.randrange(1, 12)}",
            "delivery_id": "D0" if trip_index % 5 == 0 else f"D{trip_index}",
            "driver_name": rng.choice(_DRIVERS),
        }
        statuses = ["in_transit"] * 4 + [
            "delayed",
            "arriving",
            "arriving",
            "delivered",
            "delivered",
        ]
        for status in statuses[: rng.choice([1, 6, 7, 8, 9, 9, 9])]:
            sent_at += timedelta(seconds=rng.choice(_EVENT_GAP_SECONDS))
            step = rng.choice([0, 0.0003, 0.0003, 0.006])
            latitude = min(round(latitude + rng.uniform(-step, step), 6), 90.0)
            longitude = round(
                (longitude + rng.uniform(-step, step) + 180) % 360 - 180, 6
            )
            values = (
                latitude,
                longitude,
                rng.choice(_SPEEDS),
                status,
                _format_timestamp(rng, sent_at),
            )
            fields = dict(zip(EVENT_FIELDS, [*trip_fields.values(), *values]))
            if rng.random() < 0.2:
                name = rng.choice(EVENT_FIELDS)
                fields[name] = rng.choice(_EDGE_CASE_VALUES[name])
            elif rng.random() < 0.01:
                fields |= {"latitude": 0.0, "longitude": 0.0}
            reports += [(sent_at, fields)] * rng.choices([1, 2, 4], [90, 7, 3])[0]
    return reports


def _format_timestamp(rng: random.Random, timestamp: datetime) -> str:
    naive = timestamp.replace(tzinfo=None)
    with_offset = timestamp.astimezone(timezone(-timedelta(hours=3, minutes=30)))
    variants = [
        naive.isoformat(),
        naive.isoformat(" "),
        f"{naive.isoformat()}Z",
        with_offset.isoformat(),
    ]
    return rng.choices(variants, [7, 1, 1, 1])[0]


def _generate_feed_fields(rng: random.Random) -> dict:
    return {
        "delay_flag": rng.choice([True, True, False, False, False, None, "true", 1]),
        "eta_minutes": rng.choice([12.34, 50, "7.5", None]),
        "data_type": "gps_update",
    }


def _to_json(rng: random.Random, fields: dict) -> str:
    fields = dict(fields)
    fault = rng.randrange(30)
    name = rng.choice(EVENT_FIELDS)
    if fault == 0:
        fields[name.capitalize()] = fields.pop(name)
    elif fault == 1:
        fields[rng.choice(MEASUREMENT_FIELDS)] = rng.choice(_EDGE_CASE_NUMBERS)
    elif fault == 2:
        fields |= {"device": {"speed": 5}, 'odd ": 1, key': 'odd ": 2, text'}
    elif fault == 3:
        fields["vehicle_id"] = 17
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def _generate_messages(
    rng: random.Random, reports: list[tuple[datetime, dict]]
) -> list[dict]:
    arrivals = []
    for sent_at, fields in reports:
        lag = rng.choices([0, 1, 601, 3000, 100_000], [60, 30, 4, 4, 2])[0]
        value = _to_json(rng, fields).encode()
        if rng.random() < 0.05:
            value = rng.choice(
                [*_MALFORMED_PAYLOADS, value[:-9], b"[" + value + b"]", value + b" x"]
            )
        arrivals.append(
            (sent_at.replace(microsecond=0) + timedelta(seconds=lag), value)
        )

    messages, offsets = [], [100, 100, 5000]
    for arrival_time, value in sorted(arrivals, key=lambda pair: pair[0]):
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 9], [96, 2, 2])[0]
        position = {"kafka_partition": partition, "kafka_offset": offsets[partition]}
        messages.append(
            position | {"kafka_time": arrival_time, "topic": "test", "value": value}
        )
    rng.shuffle(messages)
    return messages


def _generate_responses(rng: random.Random, events: list[dict]) -> list[dict]:
    payloads = [_to_json(rng, fields) for fields in events[:120]]
    mixed = f'[{payloads[0]}, null, 5, "{{}}", [{payloads[1]}], {{}}, {payloads[0]}]'
    bodies = [
        None,
        "",
        "[]",
        "<html>",
        mixed,
        mixed[:-30],
        mixed[:-1],
        payloads[2][:-1],
        *payloads[:20],
    ]
    bodies += [
        f"{mixed} {mixed}",
        f"{payloads[3]}, {payloads[4]}",
        f" [{', '.join(payloads[20:])}]\n",
    ]
    calls = [(body, 200) for body in bodies] + [(payloads[5], 500), (payloads[6], None)]
    fetched_at = datetime(2025, 4, 2, tzinfo=UTC)
    responses = [
        {
            "response_id": response_id,
            "fetched_at": fetched_at,
            "status_code": status_code,
            "body": body,
        }
        for response_id, (body, status_code) in enumerate(calls)
    ]
    return responses + responses[3:12]
