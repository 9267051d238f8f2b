"""Tests for execution behavior: scans, shuffles and fault tolerance."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, md5, when

from odograph import plans, storage
from odograph.analytics.places import speed_outliers, sample_by_status
from odograph.analytics.quality import deduplicate
from odograph.analytics.report import metrics_report
from odograph.jobs.tracking import merge_messages
from odograph.operators import sequences
from odograph.plans import sql
from odograph.plans.inputs import read_enriched_events, read_points
from odograph.session import run_concurrently, default_settings
from odograph.sinks.tables import KeyedTable
from odograph.sources.tables import read_table
from tests.support import archive, assert_same_rows, make_event, run_sql, settings


@pytest.fixture
def physical_plan(spark, sample_dir, capsys):
    def explain(name, data_dir=sample_dir):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plans.catalog()[name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(physical_plan):
    plan = physical_plan("spatial_metrics")
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(speed,0.0\)", plan)
    assert "ReadSchema: struct<latitude:double,longitude:double,speed:double>" in plan


@pytest.mark.parametrize("name", ["gps_message_parse", "dashboard_geo_spread"])
def test_messages_are_parsed_once(physical_plan, name):
    assert physical_plan(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("event_enrichment", 0),
        ("dashboard_message_coercion", 0),
        ("event_deduplication", 1),
        ("sink_reconciliation", 1),
        ("vehicle_trips", 1),
        ("speed_episodes", 1),
        ("track_resampling", 1),
        ("delivery_status_history", 1),
    ],
)
def test_plan_has_expected_shuffle_count(physical_plan, name, shuffles):
    assert physical_plan(name).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["vehicle_trips", "speed_episodes", "delivery_status_history"]
)
def test_sessionization_scans_and_shuffles_events_once_with_hot_key(
    physical_plan, odd_dir, tiny_slices, monkeypatch, name
):
    def explain_and_materialize(df, label):
        df.explain()
        return storage.materialize(df, label)

    monkeypatch.setattr(sequences, "materialize", explain_and_materialize)
    _, events_plan, runs_plan = physical_plan(name, odd_dir).split(
        "== Physical Plan =="
    )
    assert (events_plan.count("gps_events.parquet"), events_plan.count("Exchange")) == (
        1,
        1,
    )
    assert "gps_events.parquet" not in runs_plan


def test_running_aggregate_rescans_only_materialized_hot_key_rows(
    physical_plan, odd_dir, tiny_slices
):
    plan = physical_plan("track_resampling", odd_dir)
    assert (plan.count("gps_events.parquet"), plan.count("/hot-rows-")) == (1, 2)


def test_metrics_report_scans_archive_three_times_after_sampling(
    spark, sample_dir, capsys
):
    metrics_report(read_enriched_events(spark, sample_dir)).records.explain()
    assert capsys.readouterr().out.count("FileScan") == 3


def test_deduplication_skips_partial_aggregation_without_skew(physical_plan):
    _, pre_shuffle_plan = physical_plan("event_deduplication").split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


def test_deduplication_partially_aggregates_only_hot_keys(spark, tiny_slices, capsys):
    deduplicate(
        archive(spark, [make_event()] * 1000 + [make_event(vehicle_id="V2")])
    ).explain()
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", capsys.readouterr().out)
    assert ["partial_count" in node for node in shuffle_inputs] == [False, True]


def test_sink_metrics_prune_report_partitions_to_two_sections(physical_plan):
    plan = physical_plan("gps_stream_fanout")
    assert re.search(
        r"PartitionFilters: \[section#\d+ IN \(summary,delay_metrics\)\]", plan
    )


def test_workspace_deletes_tables_on_replace_and_on_exit(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    with storage.workspace(spark, "work") as workspace:
        original_df = workspace.store(spark.range(5), "numbers")
        replacement_df = workspace.replace(
            original_df, original_df.filter("id > 2"), "numbers"
        )
        assert not get_table_dir(original_df).exists() and replacement_df.count() == 2
    assert not get_table_dir(replacement_df).exists()


def test_hot_cell_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, capsys):
    cell = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    events_df = spark.range(60_000, numPartitions=8).select(
        col("id").alias("event_id"),
        md5(col("id").cast("string")).alias("vehicle_id"),
        (cell / 100).alias("latitude"),
        lit(3.3).alias("longitude"),
        (col("id") % 97).cast("double").alias("speed"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, skew_join_conf):
        outliers_df = speed_outliers(events_df)
        outliers_df.collect()
        outliers_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_state_lookup_broadcasts_small_batch(spark, tmp_path, capsys):
    state = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    state.seed(spark.range(100_000))
    batch_df = spark.range(10_000_000).filter("id % 1000000 = 0")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), storage.cached(batch_df):
        state.lookup(batch_df, before=0).explain()
    assert re.search("BroadcastHashJoin .* LeftSemi", capsys.readouterr().out)


def test_sample_by_status_is_independent_of_partitioning(spark, odd_dir):
    points_df = read_points(spark, odd_dir)
    assert_same_rows(
        sample_by_status(points_df.repartition(7), 20), sample_by_status(points_df, 20)
    )


def test_intermediate_tables_use_shared_directory(spark, tmp_path):
    fake_session = SimpleNamespace(
        conf={storage.SHARED_FOLDER_SETTING: str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    (tmp_path / "foreign").touch()
    with storage.temporary_folder(fake_session, "work") as scratch_dir:
        assert Path(scratch_dir).is_relative_to(tmp_path)
        storage.make_folder(spark, scratch_dir)
    assert not Path(scratch_dir).exists()
    assert (tmp_path / "foreign").exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_directory_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")


def test_default_settings_do_not_override_session_config(spark):
    with settings(spark, {"test.chosen": "own"}):
        with default_settings(
            spark, {"test.chosen": "default", "test.open": "default"}
        ):
            assert spark.conf.get("test.chosen") == "own"
            assert spark.conf.get("test.open") == "default"
        assert (spark.conf.get("test.chosen"), spark.conf.get("test.open", None)) == (
            "own",
            None,
        )


def test_concurrent_actions_all_run_before_an_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
