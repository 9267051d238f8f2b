"""Tests for the CLI commands, run against the shared test SparkSession."""

import re
import signal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from odograph import cli, plans
from odograph.plans import sql
from odograph.schema import TRACKING_SCHEMA
from odograph.session import KAFKA_PACKAGE, POSTGRES_PACKAGE
from odograph.settings import create_sinks, get_sink_packages
from odograph.sources.tables import (
    API_LOG,
    ARCHIVE,
    POSITION_TOPIC,
    TRACKING_TABLE,
    table_path,
)
from odograph.streaming.aggregates import StatusTotals
from tests.support import (
    make_event,
    make_df,
    make_message_rows,
    read_report_section,
    rows,
    run_sql,
    write_capture,
)

# Dummy settings; the tests never connect to these servers.
SERVERS = {
    "REPORT_DIR": "reports",
    "DB_HOST": "db.example",
    "DB_PORT": "5432",
    "DB_NAME": "fleet",
    "DB_USER": "someone",
    "DB_PASSWORD": "not-a-password",
    "KAFKA_SERVERS": "broker.example:9092",
    "KAFKA_CLIENT_SECURITY_PROTOCOL": "SSL",
}


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda *args: spark)
    monkeypatch.setattr(SparkSession, "stop", lambda session: None)
    monkeypatch.setattr(signal, "signal", lambda signum, handler: None)
    for name in (*SERVERS, "TRACKING_DIR", "FEED_DIR"):
        monkeypatch.delenv(name, raising=False)

    def run_command(*args, **options):
        cli.main([*args, *(f"--{name}={value}" for name, value in options.items())])

    return run_command


def test_fanout_exits_when_required_settings_are_missing(
    run, tmp_path, monkeypatch, capsys
):
    for name in ("REPORT_DIR", "DB_HOST", "DB_PORT", "DB_NAME", "KAFKA_SERVERS"):
        monkeypatch.setenv(name, SERVERS[name])
    with pytest.raises(SystemExit):
        run("fanout", folder=tmp_path, capture=tmp_path)
    assert (
        "missing required settings: DB_USER, DB_PASSWORD\n" in capsys.readouterr().err
    )


def test_settings_configure_jdbc_and_kafka_sinks(spark):
    _, tracking_sink, feed_sink, _ = create_sinks(spark, SERVERS, "job")
    assert tracking_sink.url == "jdbc:postgresql://db.example:5432/fleet"
    assert (tracking_sink.table, feed_sink.topic.options["topic"]) == (
        "vehicle_tracking",
        "dashboard_stream",
    )
    assert feed_sink.topic.options["kafka.security.protocol"] == "SSL"
    assert get_sink_packages(SERVERS) == {KAFKA_PACKAGE, POSTGRES_PACKAGE}
    assert get_sink_packages(SERVERS | {"FEED_DIR": "feed"}) == {POSTGRES_PACKAGE}


def test_streaming_job_subscribes_to_expected_topic(run, tmp_path, monkeypatch):
    reader_options = {}

    def fake_load(reader, **options):
        reader_options.update(options)
        raise KeyboardInterrupt

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    with pytest.raises(SystemExit, match="130"):
        run("stream", "dashboard", kafka=SERVERS["KAFKA_SERVERS"], folder=tmp_path)
    assert (reader_options["format"], reader_options["kafka.bootstrap.servers"]) == (
        "kafka",
        "broker.example:9092",
    )
    assert (reader_options["subscribe"], reader_options["startingOffsets"]) == (
        "dashboard_stream",
        "latest",
    )


def test_api_log_to_dashboard_end_to_end(spark, run, odd_dir, tmp_path, monkeypatch):
    for name in ("REPORT_DIR", "TRACKING_DIR", "FEED_DIR"):
        monkeypatch.setenv(name, str(tmp_path / name))
    run("ingest", log=table_path(odd_dir, API_LOG), folder=tmp_path / "topic", batch=0)
    run("fanout", capture=tmp_path / "topic", folder=tmp_path / "fanout")
    run(
        "stream",
        "dashboard",
        capture=tmp_path / "FEED_DIR",
        folder=tmp_path / "dashboard",
    )

    (metrics,) = read_report_section(
        tmp_path / "dashboard" / "panels" / "batch_id=0", "key_metrics"
    )
    assert (
        metrics["total_events"]
        == spark.read.parquet(str(tmp_path / "TRACKING_DIR")).count()
        > 0
    )


def test_recovered_events_are_appended_without_duplicates(spark, run, tmp_path):
    # The first two messages are quarantined, but the second is still usable.
    input_events = [
        make_event(speed="30"),
        make_event(timestamp="03/03/2025 08:01", speed=31),
        make_event(speed=32),
    ]
    capture = write_capture(
        tmp_path / "capture.parquet", make_message_rows(input_events)
    )
    target_path = str(tmp_path / "table")
    make_df(spark, [], TRACKING_SCHEMA).write.parquet(target_path)
    run("append", table=target_path, capture=capture, folder=tmp_path / "first")
    run("screen", capture=capture, output=tmp_path)
    run("recover", screened=tmp_path, folder=tmp_path / "topic", batch=0)
    run(
        "append",
        table=target_path,
        capture=tmp_path / "topic",
        folder=tmp_path / "second",
    )

    assert rows(spark.read.parquet(target_path), "speed") == [(30.0,), (31.0,), (32.0,)]
    corrections_df = spark.read.parquet(
        str(tmp_path / "recovered" / "version=1" / "was_used=true")
    )
    assert rows(corrections_df, "kafka_offset") == [(1,)]


def test_expired_directories_are_listed_but_not_deleted(spark, run, tmp_path, capsys):
    table = StatusTotals(spark, str(tmp_path)).table
    for batch_id in range(table.snapshot_every + 2):
        table.upsert(table.read(before=0), batch_id)
    run("expired", "status-totals", folder=tmp_path)
    expired_paths = [Path(line) for line in capsys.readouterr().out.splitlines()]
    assert [path.name for path in expired_paths] == [
        f"batch_id={n}" for n in range(table.snapshot_every)
    ]
    assert all(path.exists() for path in expired_paths)


def test_batch_commands_write_output_tables(run, odd_dir, tmp_path):
    archive = table_path(odd_dir, ARCHIVE)
    capture = table_path(odd_dir, POSITION_TOPIC)
    run("report", archive=archive, output=tmp_path)
    run("backfill", archive=archive, table=tmp_path / "history", dates="2025-03-16")
    run("screen", capture=capture, output=tmp_path)
    run("recover", screened=tmp_path, folder=tmp_path / "topic", batch=0)
    run("repair", table=table_path(odd_dir, TRACKING_TABLE), output=tmp_path)
    run(
        "merge",
        table=tmp_path / "repaired" / "version=1",
        capture=capture,
        output=tmp_path,
    )

    written_tables = {
        file.relative_to(tmp_path).parts[0] for file in tmp_path.rglob("part-*")
    }
    assert written_tables >= {
        "metrics_report",
        "screened",
        "topic",
        "repaired",
        "merged",
        "quarantine",
    }
    assert [path.name for path in tmp_path.glob("history/event_date=*")] == [
        "event_date=2025-03-16"
    ]


def test_missing_table_error_includes_table_name(run, tmp_path):
    with pytest.raises(SystemExit, match="gps_events.parquet"):
        run("query", "safety_metrics", data=tmp_path)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        plans.catalog()
    )
