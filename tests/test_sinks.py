"""Test that sinks are idempotent: a batch is stored exactly once, even when replayed."""

from datetime import UTC, datetime
from unittest.mock import Mock, call
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, raise_error

from odograph import storage
from odograph.analytics import fleet
from odograph.analytics.report import SECTIONS
from odograph.operators.prepare import enrich
from odograph.schema import ARRIVAL_ORDER, EVENT_FIELDS, TRACKING_FIELDS
from odograph.sinks import topics
from odograph.sinks.console import ConsoleSink
from odograph.sinks.reports import ReportSink
from odograph.sinks.tables import (
    KeyedTable,
    list_committed_batches,
    period_overlap_filter,
)
from odograph.sinks.topics import FeedSink, FolderTopic, KafkaTopic
from odograph.sinks.tracking import (
    ExistingFolderSink,
    FolderTrackingSink,
    JdbcTrackingSink,
)
from odograph.streaming.job import parse_valid_events
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    make_df,
    messages,
    records,
    read_report_section,
    rows,
)


@pytest.fixture(scope="module")
def batch(spark):
    """Return a batch of twelve events, including one duplicate."""
    events = [make_event(n, speed=10.0 * n, driver_name="Ann " * 10) for n in range(11)]
    return enrich(
        parse_valid_events(messages(spark, events + events[:1]), *EVENT_FIELDS)
    )


@pytest.fixture(params=["folder", "database"])
def tracking(spark, tmp_path, request):
    if request.param == "folder":
        sink = FolderTrackingSink(spark, str(tmp_path / "tracking"))
    else:
        # Derby is bundled with Spark and runs in-process.
        url = f"jdbc:derby:memory:{uuid4().hex};create=true"
        sink = JdbcTrackingSink(spark, url, "vehicle_tracking")
    sink.open()
    return sink


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], snapshot_every=2
    )


def make_key_value_df(spark, *pairs):
    return make_df(spark, pairs, "key string, n bigint")


def test_replay_completes_partially_written_batch(tracking, batch):
    tracking.write(batch.filter("kafka_offset < 5"), 7)
    for _ in range(2):
        tracking.open()
        tracking.write(batch, 7)
    assert_same_rows(tracking.read(), batch.select(*TRACKING_FIELDS))


def test_jdbc_sink_preserves_existing_schema_and_rows(spark, batch):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    existing_df = batch.select(*TRACKING_FIELDS)
    existing_df.write.jdbc(url, "vehicle_tracking")
    sink = JdbcTrackingSink(spark, url, "vehicle_tracking")
    for batch_id in (0, 0, 1, 1):
        sink.open()
        sink.write(batch, batch_id)
    assert_same_rows(
        spark.read.jdbc(url, sink.table),
        existing_df.union(existing_df).union(existing_df),
    )
    staged_df = spark.read.jdbc(url, sink.staging_table)
    assert rows(staged_df, "batch_id") == [(1,)] * 12

    task_retry_df = spark.createDataFrame(staged_df.take(1), staged_df.schema)
    with pytest.raises(Exception, match="duplicate key"):
        task_retry_df.write.jdbc(url, sink.staging_table, mode="append")


def test_replay_moves_only_remaining_files(spark, tmp_path, batch, monkeypatch):
    def move_then_fail(*args):
        move_file(*args)
        raise OSError("power cut")

    existing_df = batch.select(*TRACKING_FIELDS)
    move_file = storage.move_file
    sink = ExistingFolderSink(spark, str(tmp_path / "table"), str(tmp_path / "staging"))
    existing_df.write.parquet(sink.folder)
    initial_files = set(sink.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(storage, "move_file", move_then_fail)
        sink.write(batch.repartition(3), 0)
    assert 12 < sink.read().count() < 24
    for _ in range(2):
        sink.open()
        sink.write(batch.repartition(2), 0)
    assert_same_rows(
        spark.read.parquet(sink.folder, mergeSchema=True),
        existing_df.union(existing_df),
    )
    assert initial_files < set(sink.read().inputFiles())


def test_open_fails_on_missing_table_or_schema_mismatch(spark, tmp_path, batch):
    sink = ExistingFolderSink(spark, str(tmp_path / "table"), str(tmp_path / "staging"))
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        sink.open()
    batch.write.parquet(sink.folder)
    with pytest.raises(ValueError, match="no tracking table"):
        sink.open()


def test_open_fails_on_unreachable_broker(spark, tmp_path, monkeypatch):
    producer = Mock(**{"partitionsFor.side_effect": TimeoutError("no metadata")})
    monkeypatch.setattr(
        topics, "_producer", producer_factory := Mock(return_value=producer)
    )
    with pytest.raises(TimeoutError):
        KafkaTopic(spark, "broker.example:9092", "feed", str(tmp_path)).open()
    assert (
        producer_factory.call_args.args[1]["bootstrap.servers"] == "broker.example:9092"
    )
    assert producer.method_calls == [call.partitionsFor("feed"), call.close()]


def test_missing_columns_default_to_null_or_false(tracking, batch):
    tracking.write(batch.drop("status", "delay_flag"), 0)
    assert rows(tracking.read(), "status", "delay_flag") == [(None, False)] * 12


def test_write_failure_propagates(tracking, batch):
    with pytest.raises(PySparkException, match="disk full"):
        tracking.write(batch.withColumn("status", raise_error("disk full")), 0)


def test_folder_topic_write_is_idempotent(spark, tmp_path, batch):
    topic = FolderTopic(spark, str(tmp_path))
    for batch_id in (0, 0, 1):
        FeedSink(topic).write(batch, batch_id)
    assert topic.read().count() == 24


def test_folder_topic_loses_no_rows_when_batch_id_is_reused(spark, tmp_path, batch):
    topic = FolderTopic(spark, str(tmp_path))
    FeedSink(topic).write(batch.filter("kafka_offset < 5"), 0)
    initial_files = topic.read().inputFiles()
    FeedSink(topic).write(batch.filter("kafka_offset > 2"), 0)
    assert rows(topic.read(), "kafka_offset") == [(offset,) for offset in range(12)]
    assert set(initial_files) < set(topic.read().inputFiles())


def test_kafka_topic_write_is_idempotent(spark, tmp_path, batch, monkeypatch):
    save_calls = []

    def fake_save(writer, **options):
        save_calls.append((options, rows(writer._df, "key")))

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    for _ in range(2):
        FeedSink(KafkaTopic(spark, "broker.example:9092", "feed", str(tmp_path))).write(
            batch, 3
        )
    ((options, keys),) = save_calls
    assert (options["format"], options["topic"]) == ("kafka", "feed")
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert keys == sorted((f"0:{offset}",) for offset in range(12))


def test_console_shows_ten_untruncated_rows(batch, capsys):
    ConsoleSink().write(batch, 0)
    assert capsys.readouterr().out.count("Ann " * 10) == 10


def test_replay_overwrites_report_with_all_batch_metrics(spark, tmp_path, batch):
    sink = ReportSink(spark, str(tmp_path))
    start_time = datetime.now(UTC)
    sink.write(batch.withColumn("status", lit("outdated")), 4)
    sink.write(batch, 4)
    metrics = (
        fleet.summary(batch),
        fleet.status_breakdown(batch),
        fleet.delay_comparison(batch).orderBy(desc("count")),
        fleet.vehicle_performance(batch),
        fleet.status_transitions(batch, ARRIVAL_ORDER),
        fleet.spatial_spread(batch),
        fleet.hourly(batch),
        fleet.safety(batch),
    )
    for section, expected in zip(SECTIONS, metrics, strict=True):
        report_rows = read_report_section(tmp_path / "batch_id=4", section)
        assert all(
            datetime.fromisoformat(x["last_updated"]) >= start_time for x in report_rows
        )
        actual = [{name: x[name] for name in expected.columns} for x in report_rows]
        assert actual == [pytest.approx(record) for record in records(expected)]


def test_keyed_table_upserts_and_deletes_across_snapshots(spark, keyed):
    keyed.seed(make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    keyed.seed(make_key_value_df(spark, ("ignored", 1)))
    for batch_id, pair in enumerate(
        [("a", 2), ("b", 0), (None, 3), ("a", 0), ("b", 4)]
    ):
        keyed.upsert(make_key_value_df(spark, pair), batch_id, delete_if=col("n") == 0)
    assert rows(keyed.read()) == [(None, 3), ("b", 4)]
    assert rows(keyed.read(before=2)) == [(None, 1), ("a", 2)]


def test_snapshot_compacts_only_recent_batches_and_retains_tombstones(
    spark, tmp_path, keyed
):
    keyed.seed(make_key_value_df(spark, *((f"old {n}", 1) for n in range(50))))
    for batch_id in range(8):
        pair = ("old 0", 0) if batch_id == 4 else ("new", batch_id + 1)
        keyed.upsert(make_key_value_df(spark, pair), batch_id, delete_if=col("n") == 0)
    assert spark.read.parquet(str(tmp_path / "snapshots" / "batch_id=6")).count() == 2
    assert rows(keyed.read()) == sorted(
        [("new", 8), *((f"old {n}", 1) for n in range(1, 50))]
    )


def test_time_range_lookup_finds_long_and_sparse_periods_in_snapshots(spark, tmp_path):
    schema = "key int, start timestamp, end timestamp"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], 2, period=("start", "end")
    )
    daily_rows = [(day, at(86_400 * day), at(86_400 * day + 60)) for day in range(100)]
    for batch_id, changes in enumerate(
        [daily_rows, [(0, at(0), at(86_400 * 61))], [], []]
    ):
        table.upsert(make_df(spark, changes, schema), batch_id)
    overlap_filter = period_overlap_filter(
        make_df(spark, daily_rows[60:], schema), "end"
    )
    result = table.lookup(
        make_df(spark, daily_rows, schema).select("key"), 4, overlap_filter
    )
    assert rows(result, "key") == [(key,) for key in (0, *range(60, 100))]


def test_merge_is_idempotent_on_replay(spark, keyed):
    def sum_by_key(versions_df):
        return versions_df.groupBy("key").agg(F.sum("n").alias("n"))

    for batch_id in (0, 1, 1, 2, 2):
        keyed.merge(
            make_key_value_df(spark, (None, 1), (str(batch_id), 1)),
            batch_id,
            sum_by_key,
        )
    assert rows(keyed.read()) == [(None, 3), ("0", 1), ("1", 1), ("2", 1)]


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path, keyed):
    for batch_id in (0, 1):
        keyed.upsert(make_key_value_df(spark, ("a", batch_id)), batch_id)
    for marker in tmp_path.glob("*/batch_id=1/_SUCCESS"):
        marker.unlink()
    assert list_committed_batches(spark, str(tmp_path / "changes")) == [0]
    assert rows(keyed.read()) == [("a", 0)]


def test_expired_folders_are_not_needed_for_reads_or_replay(spark, keyed):
    for batch_id in range(6):
        keyed.upsert(make_key_value_df(spark, (str(batch_id), 1)), batch_id)
    required_files = keyed.read().inputFiles() + keyed.read(before=5).inputFiles()
    expired = keyed.expired_folders()
    assert len(expired) == 5
    assert not any(
        f"{folder}/" in file for folder in expired for file in required_files
    )
