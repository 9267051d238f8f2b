"""Tests for batch job outputs, including behavior on reruns.

The corrupted messages are synthetic test data.
"""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from odograph import schema, storage
from odograph.analytics import fleet
from odograph.analytics.report import SECTIONS
from odograph.jobs import history, intake, tracking
from odograph.operators.prepare import enrich
from tests.support import (
    archive,
    assert_same_rows,
    make_event,
    make_df,
    messages,
    records,
    read_report_section,
    rows,
)

DAY = 86_400


def make_tracking_table(spark, *events):
    return make_df(
        spark,
        [event | {"delay_flag": False} for event in events],
        schema.TRACKING_SCHEMA,
    )


def test_backfill_overwrites_only_requested_date_partitions(spark, tmp_path):
    def make_daily_archive(speed):
        events = [
            make_event(0),
            make_event(DAY),
            make_event(2 * DAY),
            make_event(timestamp="no fix"),
        ]
        return archive(spark, [event | {"speed": speed} for event in events])

    table_path = str(tmp_path)
    history.load_history(make_daily_archive(20.0), table_path)
    history.load_history(make_daily_archive(50.0), table_path, ["2025-03-04", None])
    assert rows(history.read_history(spark, table_path), "event_date", "speed") == [
        (None, 50.0),
        (date(2025, 3, 3), 20.0),
        (date(2025, 3, 4), 50.0),
        (date(2025, 3, 5), 20.0),
    ]


def test_empty_report_overwrites_previous_report_and_preserves_other_files(
    spark, tmp_path
):
    output_dir = tmp_path / "new" / "folder"
    history.write_history_report(
        archive(spark, [make_event(0), make_event(1)]), str(output_dir)
    )
    (output_dir / "notes.txt").write_text("keep")
    report_path = Path(
        history.write_history_report(archive(spark, []), str(output_dir))
    )

    row_counts = {
        section: len(read_report_section(report_path, section)) for section in SECTIONS
    }
    single_row_sections = {"summary": 1, "spatial_metrics": 1, "safety_metrics": 1}
    assert row_counts == dict.fromkeys(SECTIONS, 0) | single_row_sections
    assert read_report_section(report_path, "summary")[0]["total_events"] == 0
    assert (output_dir / "notes.txt").exists()


@pytest.mark.parametrize(
    "events", [[], [make_event(speed=0.0, status=None, timestamp=None)]]
)
def test_report_writes_null_metrics_explicitly(spark, tmp_path, events):
    enriched_df = enrich(archive(spark, events))
    metric_fns = {
        "summary": fleet.summary,
        "status_breakdown": fleet.status_breakdown,
        "delay_metrics": fleet.delay_comparison,
        "vehicle_performance": fleet.vehicle_performance,
        "spatial_metrics": fleet.spatial_spread,
        "time_based_metrics": fleet.hourly,
        "safety_metrics": fleet.safety,
    }
    report_path = Path(
        history.write_history_report(archive(spark, events), str(tmp_path))
    )
    for section, metric_fn in metric_fns.items():
        section_records = read_report_section(report_path, section)
        assert all(record.pop("last_updated") for record in section_records)
        assert section_records == records(metric_fn(enriched_df))


def test_report_is_not_committed_when_a_section_fails(spark, tmp_path):
    events_df = archive(spark, [make_event()]).repartition(2)
    failing_df = events_df.withColumn(
        "driver_name", raise_error("bad block").cast("string")
    )
    with pytest.raises(PySparkException, match="bad block"):
        history.write_history_report(failing_df, str(tmp_path))
    assert not storage.is_committed(spark, str(tmp_path / "metrics_report"))


def test_validation_accepts_typed_events_and_quarantines_raw_bytes(spark, tmp_path):
    invalid_payload = json.dumps(make_event(speed="30")).encode()
    messages_df = messages(spark, [make_event(), invalid_payload, b"\xff\x00", None])
    for _ in range(2):
        result = intake.validate_messages(messages_df, str(tmp_path))
    assert rows(result.accepted, *schema.EVENT_FIELDS) == [tuple(make_event().values())]
    all_fields = ",".join(schema.EVENT_FIELDS)
    assert rows(result.quarantined, "kafka_offset", "bad_fields", "value") == [
        (1, "speed", invalid_payload),
        (2, all_fields, b"\xff\x00"),
        (3, all_fields, None),
    ]


def test_recovery_normalizes_only_unambiguous_messages(spark):
    payload = json.dumps(make_event())
    misformatted = [
        make_event(speed="30.0"),
        payload.replace("status", "Status"),
        f"[{payload}]",
    ]
    nonstandard_timestamps = [
        make_event(timestamp=1740988800),
        make_event(timestamp="03/03/2025 08:00"),
    ]
    unrecoverable = [
        make_event(speed="n/a"),
        make_event(status=None),
        make_event(Speed=1),
        payload[:-1],
        None,
    ]
    messages_df = messages(
        spark,
        [
            *misformatted,
            *nonstandard_timestamps,
            *unrecoverable,
            f"[{payload}, {payload}]",
        ],
    )
    recovered = rows(intake.recover_messages(messages_df), "kafka_offset", "value")
    expected = [make_event()] * 3 + [make_event(timestamp="2025-03-03 08:00:00")] * 2
    assert [(offset, json.loads(value)) for offset, value in recovered] == list(
        enumerate(expected)
    )


def test_merge_is_idempotent(spark, tmp_path):
    target_df = make_tracking_table(
        spark,
        make_event(0),
        make_event(0),
        make_event(1),
        make_event(1),
        make_event(vehicle_id=None),
    )
    incoming = [
        make_event(0, speed=20),
        make_event(0, speed=5),
        make_event(2),
        *[make_event(vehicle_id=None)] * 2,
    ]
    messages_df = messages(spark, incoming)
    for _ in range(2):
        first = tracking.merge_messages(target_df, messages_df, str(tmp_path / "first"))
    assert rows(first.table, "action", "speed", "delay_flag") == [
        ("inserted", 30, False),
        *[("kept", 30, False)] * 3,
        ("updated", 5, True),
    ]
    assert rows(first.quarantined, "kafka_offset") == [(3,), (4,)]

    second = tracking.merge_messages(
        first.table.drop("action"), messages_df, str(tmp_path / "second")
    )
    assert_same_rows(second.table.drop("action"), first.table.drop("action"))


def test_repair_is_idempotent(spark, tmp_path):
    tracking_df = make_tracking_table(
        spark,
        make_event(speed=10.0),
        make_event(speed=10.0),
        make_event(speed=-1.0),
        make_event(),
    )
    first = tracking.repair_table(tracking_df, str(tmp_path / "first"))
    audit = rows(first.audit, "delay_flag", "eta_minutes", "copies", "flag_corrected")
    assert audit == [(False, 50.0, 1, False), (True, 150.0, 2, True)]
    second = tracking.repair_table(first.table, str(tmp_path / "second"))
    assert_same_rows(second.table, first.table)


def test_merge_reads_previous_version_without_overwriting_it(spark, tmp_path):
    output_dir = str(tmp_path)
    first = tracking.merge_messages(
        make_tracking_table(spark), messages(spark, [make_event(0)]), output_dir
    )
    target_df = first.table.drop("action")
    second = tracking.merge_messages(
        target_df, messages(spark, [make_event(1)]), output_dir
    )
    assert (first.table.count(), second.table.count()) == (1, 2)


def test_failed_write_does_not_change_latest_version(spark, tmp_path):
    table_path = str(tmp_path)
    storage.write_version(spark.range(3), table_path)
    with pytest.raises(PySparkException, match="disk full"):
        storage.write_version(
            spark.range(3).filter(raise_error("disk full").isNull()), table_path
        )
    assert storage.latest_version_path(spark, table_path) == f"{table_path}/version=1"
