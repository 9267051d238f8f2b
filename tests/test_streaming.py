"""Tests for streaming jobs across micro-batches, crashes and restarts."""

import os
from itertools import batched

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from odograph.analytics.dashboard import PANELS, build_event_buffer
from odograph.plans import sql
from odograph.schema import ARRIVAL_ORDER
from odograph.settings import create_sinks
from odograph.sinks.base import Sink
from odograph.sinks.tables import KeyedTable
from odograph.sources.captures import read_capture, stream_capture
from odograph.sources.tables import DASHBOARD_TOPIC, POSITION_TOPIC, table_path
from odograph.streaming import aggregates, deliveries, vehicles
from odograph.streaming.dashboard import LiveDashboard
from odograph.streaming.deduplication import DeduplicationJob
from odograph.streaming.fanout import Fanout
from odograph.streaming.job import await_termination
from odograph.streaming.replay import BATCH_BYTES_SETTING, daily_steps, replay
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    make_message_rows,
    rows,
    run_sql,
    settings,
    write_capture,
)

HOUR = 3600


class MicroBatchRunner:
    """Run a job one micro-batch at a time, creating a new job instance for each batch."""

    def __init__(self, spark, tmp_path, job_factory):
        self.spark, self.topic = spark, tmp_path / "topic"
        self.job = lambda: job_factory(spark, str(tmp_path / "job"))
        self.sent = 0

    def send(self, *values, arrivals=None):
        indexed_rows = enumerate(make_message_rows(values, arrivals), start=self.sent)
        return self.send_rows(
            [row | {"kafka_offset": offset} for offset, row in indexed_rows]
        )

    def send_rows(self, message_rows, crash=False):
        """Process one batch. With ``crash``, the first attempt fails between write and commit."""
        write_capture(self.topic / f"{self.sent}.parquet", message_rows)
        self.sent += len(message_rows)
        if crash:
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run(inject_failure(self.job()))
        return self.run(self.job())

    def run(self, job):
        await_termination(
            job.start(stream_capture(self.spark, str(self.topic)), availableNow=True)
        )
        return job


def inject_failure(job, in_batch=None):
    original_process_batch = job.process_batch

    def process_then_fail(batch, batch_id):
        original_process_batch(batch, batch_id)
        if in_batch in (None, batch_id):
            raise RuntimeError("power cut")

    job.process_batch = process_then_fail
    return job


def run_three_batches_with_crash(runner, capture_path, crash_batch_id=1):
    sort_keys = [(name, "ascending") for name in ARRIVAL_ORDER]
    message_rows = pq.read_table(capture_path).sort_by(sort_keys).to_pylist()
    for batch_id, batch_rows in enumerate(
        batched(message_rows, len(message_rows) // 3 + 1)
    ):
        runner.send_rows(batch_rows, crash=batch_id == crash_batch_id)
    return runner.job()


class RecordingSink(Sink):
    name = "recorder"

    def __init__(self):
        self.batches = {}

    def write(self, events, batch_id):
        self.batches[batch_id] = [offset for (offset,) in rows(events, "kafka_offset")]


class UnreachableSink(RecordingSink):
    name = "unreachable"

    def open(self):
        raise ConnectionError("no route")


@pytest.fixture
def feed(spark, tmp_path):
    return lambda job_factory: MicroBatchRunner(spark, tmp_path, job_factory)


@pytest.mark.parametrize(
    "job_type, columns",
    [
        (aggregates.ActiveFleet, ["*"]),
        (aggregates.FinalizedMinuteTrend, ["*"]),
        (DeduplicationJob, ["vehicle_id", "timestamp"]),
    ],
)
def test_crash_recovery_matches_uninterrupted_run(
    spark, odd_dir, tmp_path_factory, job_type, columns
):
    def run_job(crash_batch_id):
        runner = MicroBatchRunner(spark, tmp_path_factory.mktemp("stream"), job_type)
        job = run_three_batches_with_crash(
            runner, table_path(odd_dir, POSITION_TOPIC), crash_batch_id
        )
        return job.result().select(*columns)

    assert_same_rows(run_job(crash_batch_id=1), run_job(crash_batch_id=None))


def test_live_panels_match_batch_panels_over_latest_events(spark, odd_dir, feed):
    capture_path = table_path(odd_dir, DASHBOARD_TOPIC)
    job = run_three_batches_with_crash(feed(LiveDashboard), capture_path)
    latest_events = build_event_buffer(read_capture(spark, capture_path))
    for name, panel in PANELS.items():
        assert_same_rows(job.panel(name), panel(latest_events))


def test_sink_that_fails_to_open_is_skipped_unless_required(spark, feed, caplog):
    def make_runner(*sinks, required=()):
        return feed(lambda _, folder: Fanout(spark, folder, sinks, required))

    with pytest.raises(RuntimeError, match="no sink"):
        make_runner(UnreachableSink()).send(make_event())
    with pytest.raises(ConnectionError):
        make_runner(UnreachableSink(), RecordingSink(), required=["unreachable"]).send(
            make_event()
        )
    skipped_sink, healthy_sink = (
        make_runner(UnreachableSink(), RecordingSink()).send(make_event()).sinks
    )
    assert (skipped_sink.batches, healthy_sink.batches) == ({}, {0: [0]})
    assert "skipping the sink unreachable" in caplog.text


def test_batch_without_valid_events_is_not_written(spark, feed):
    sink = RecordingSink()
    runner = feed(lambda _, folder: Fanout(spark, folder, [sink]))
    runner.send(make_event(speed=-1), None)
    runner.send(make_event())
    assert sink.batches == {1: [2]}


def test_interrupted_replay_resumes_in_arrival_order(spark, tmp_path):
    days = [10, 0, 9, 0]
    message_rows = make_message_rows(
        [make_event()] * 4, [24 * HOUR * day for day in days]
    )
    capture_path = write_capture(tmp_path / "capture.parquet", message_rows)
    sink = RecordingSink()

    def make_job():
        return Fanout(spark, str(tmp_path / "job"), [sink])

    with pytest.raises(StreamingQueryException, match="power cut"):
        replay(
            inject_failure(make_job(), in_batch=1),
            capture_path,
            str(tmp_path / "staging"),
            daily_steps(),
        )
    replay(make_job(), capture_path, str(tmp_path / "staging"), daily_steps())
    assert sink.batches == {0: [1, 3], 1: [2], 2: [0]}


def test_large_capture_is_replayed_in_multiple_batches_without_staging(spark, tmp_path):
    for index, message in enumerate(make_message_rows([make_event()] * 3)):
        write_capture(tmp_path / "capture" / f"{index}.parquet", [message])
    job = Fanout(spark, str(tmp_path / "job"), [RecordingSink()])
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        replay(job, str(tmp_path / "capture"), str(tmp_path / "staging"))
    assert sorted(job.sinks[0].batches.values()) == [[0], [1], [2]]
    assert not (tmp_path / "staging").exists()


def test_large_capture_is_split_into_batches_in_arrival_order(spark, tmp_path):
    message_rows = make_message_rows([make_event()] * 4, [30, 0, 20, 10])
    capture_path = write_capture(tmp_path / "capture.parquet", message_rows)
    job = Fanout(spark, str(tmp_path / "job"), [RecordingSink()])
    job.needs_arrival_order = True
    with settings(spark, {BATCH_BYTES_SETTING: str(os.path.getsize(capture_path) - 1)}):
        replay(job, capture_path, str(tmp_path / "staging"))
    assert job.sinks[0].batches == {0: [1], 1: [3], 2: [2], 3: [0]}


def test_replay_accepts_new_captures_and_rejects_modified_ones(spark, tmp_path):
    message_rows = make_message_rows([make_event()] * 3)
    first_path, second_path = (
        write_capture(tmp_path / f"{n}.parquet", [message_rows[n]]) for n in (0, 1)
    )
    job = Fanout(spark, str(tmp_path / "job"), [RecordingSink()])
    for capture_path in (first_path, second_path, f"file://{first_path}"):
        replay(job, capture_path, str(tmp_path / "staging"), daily_steps())
    assert job.sinks[0].batches == {0: [0], 1: [1]}

    write_capture(tmp_path / "1.parquet", message_rows[1:])
    with pytest.raises(ValueError, match="has changed"):
        replay(job, second_path, str(tmp_path / "staging"), daily_steps())


def test_late_event_merges_two_sessions(feed):
    runner = feed(vehicles.VehicleSessions)
    assert runner.send(make_event(0), make_event(1200)).result().count() == 2
    sessions_df = runner.send(make_event(600)).result()
    assert rows(sessions_df, "session_start", "session_end", "events") == [
        (at(0), at(1200), 3)
    ]


def test_finalized_window_ignores_late_events(feed):
    runner = feed(aggregates.FinalizedMinuteTrend)
    assert (
        rows(runner.send(make_event(0), make_event(659), arrivals=[0, 659]).result())
        == []
    )
    assert rows(runner.send(make_event(660), arrivals=[660]).result()) == [
        (at(0), 1, 30.0)
    ]
    assert rows(runner.send(make_event(30), arrivals=[700]).result()) == [
        (at(0), 1, 30.0)
    ]


def test_finalized_windows_do_not_depend_on_replay_batch_size(spark, tmp_path):
    # The second event is an hour late and the last is a day late.
    events = [make_event(HOUR), make_event(0), make_event(25 * HOUR), make_event(1)]
    message_rows = make_message_rows(events, [HOUR, 12 * HOUR, 25 * HOUR, 26 * HOUR])
    capture_path = write_capture(tmp_path / "capture.parquet", message_rows)
    for batch_bytes in ("100", "1000000"):
        job = aggregates.FinalizedMinuteTrend(spark, str(tmp_path / batch_bytes))
        with settings(spark, {BATCH_BYTES_SETTING: batch_bytes}):
            replay(job, capture_path, f"{job.folder}/staging")
        assert rows(job.result()) == [(at(0), 1, 30.0), (at(HOUR), 1, 30.0)]


def test_speeding_alert_fires_once_on_third_distinct_event_even_if_late(feed):
    runner = feed(vehicles.SpeedingAlerts)
    first_event = make_event(0, speed=90.0)
    assert (
        runner.send(
            first_event, first_event, make_event(10, speed=120.0), make_event(20)
        )
        .result()
        .isEmpty()
    )
    assert (
        runner.send(first_event, make_event(300, speed=99.0), arrivals=[400, 401])
        .result()
        .isEmpty()
    )
    expected = [("V1", at(0), at(48 * HOUR), 120.0, 6.5, 3.3)]
    assert (
        rows(runner.send(make_event(299, speed=81.0), arrivals=[48 * HOUR]).result())
        == expected
    )
    assert (
        rows(runner.send(make_event(5, speed=150.0), arrivals=[49 * HOUR]).result())
        == expected
    )


@pytest.mark.parametrize(
    "job_type",
    [
        vehicles.SpeedingAlerts,
        vehicles.VehicleSessions,
        deliveries.ArrivalMatching,
        deliveries.StatusTransitions,
        deliveries.StalledDeliveries,
    ],
)
def test_state_reads_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path_factory, monkeypatch, job_type
):
    def count_state_rows_read(history_size):
        # Generate history for one vehicle, with a new delivery and session every 30 minutes.
        event_times = [-1800 * n for n in range(history_size)]
        history = [
            make_event(time, delivery_id=f"D{time}", status="delivered", speed=90)
            for time in event_times
        ]
        runner = MicroBatchRunner(spark, tmp_path_factory.mktemp("stream"), job_type)
        runner.send(*history, arrivals=event_times)
        counts = []
        with monkeypatch.context() as patch:
            patch.setattr(
                KeyedTable, "lookup", with_count_tracking(KeyedTable.lookup, counts)
            )
            runner.send(
                make_event(1, delivery_id="D0", status="arriving", speed=90),
                arrivals=[1],
            )
        return sum(counts)

    # A lookup reads whole 1,000-row pages, here at most one from each of eight files.
    assert count_state_rows_read(100_000) <= count_state_rows_read(1_000) + 8_000


def with_count_tracking(lookup, counts):
    def wrapper(*args, **kwargs):
        lookup_df = lookup(*args, **kwargs)
        counts.append(count_scanned_rows(lookup_df))
        return lookup_df

    return wrapper


def count_scanned_rows(lookup_df):
    """Return the number of rows output by a lookup's Parquet scans."""
    with settings(lookup_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = lookup_df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    counts = (
        x.metrics().apply("numOutputRows")
        for x in scans
        if "is_deleted" in x.toString()
    )
    return sum(count.value() for count in counts)


def test_deduplication_state_expires_after_one_day(feed):
    runner = feed(DeduplicationJob)
    null_key_event = make_event(vehicle_id=None)
    runner.send(make_event(), null_key_event, null_key_event)
    runner.send(make_event(), make_event(1), arrivals=[24 * HOUR - 1, 80 * HOUR])
    deduplicated_df = runner.send(make_event(), arrivals=[81 * HOUR]).result()
    assert rows(deduplicated_df, "kafka_offset") == [(0,), (1,), (2,), (4,), (5,)]


def test_stall_alert_fires_once_before_delivery_resumes(feed):
    runner = feed(deliveries.StalledDeliveries)
    assert (
        runner.send(make_event(), make_event(delivery_id="D2"), arrivals=[0, 1800])
        .result()
        .isEmpty()
    )
    alerts_df = runner.send(make_event(delivery_id="D2"), arrivals=[1801]).result()
    assert rows(alerts_df, "delivery_id", "silent_since") == [("D1", at(0))]
    assert runner.send(make_event(), arrivals=[1900]).result().count() == 1


def test_arrival_notice_and_delivery_confirmation_match_in_either_order(feed):
    runner = feed(deliveries.ArrivalMatching)
    runner.send(make_event(1000, status="delivered"))
    notices_df = runner.send(
        make_event(100, status="arriving"), make_event(99, status="arriving")
    ).result()
    assert rows(notices_df, "kafka_offset", "wait_seconds") == [(1, 900), (2, None)]
    notices_df = runner.send(make_event(999, status="delivered")).result()
    assert rows(notices_df, "kafka_offset", "wait_seconds") == [(1, 899), (2, 900)]


def test_valid_events_are_routed_to_on_time_or_late_table(feed):
    runner = feed(vehicles.LateMessages)
    runner.send(make_event(1000), make_event(99_000), arrivals=[1000, 1001])
    job = runner.send(make_event(400), make_event(399), arrivals=[1002, 1003])
    assert rows(job.on_time.read(), "kafka_offset") == [(0,), (2,)]
    assert rows(job.result(), "kafka_offset", "seconds_behind") == [(3, 601)]
