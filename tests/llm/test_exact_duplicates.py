import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, when

from odograph.llm import definitions, queries
from odograph.llm.documents import read
from odograph.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tests.llm import corpus
from tests.support import assert_same_rows, make_df, rows, settings


def test_sample_matches_reference_sql_with_one_range_shuffle_and_no_python(
    spark, sample_dir
):
    result = queries.exact_duplicate_groups(spark, sample_dir)
    plan = corpus.physical_plan(result)
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    assert not corpus.runs_python(result)
    expected = corpus.run_sql(
        definitions.EXACT_DUPLICATE_GROUPS, read(spark, sample_dir)
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("min_hot_rows", [1, 256])
def test_matching_ignores_only_ascii_case_in_edge_case_texts(spark, min_hot_rows):
    prefix = "x" * 2_000_000
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "Éa",
        "ÉA",
        "éa",
        "éa ",
        prefix + "a",
        prefix + "A",
        prefix + "b",
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    marked = mark_exact_duplicates(docs, "largest", min_hot_rows)
    assert_same_rows(marked, corpus.run_sql(definitions.EXACT_DUPLICATE_GROUPS, docs))


@pytest.mark.parametrize("min_hot_rows", [1, 256])
def test_deduplicates_identical_rows_and_prefers_non_null_ids(spark, min_hot_rows):
    data = [
        (5, "A"),
        (5, "A"),
        (None, "a"),
        (7, "a"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (3, ""),
    ]
    docs = corpus.with_conflicting_columns(make_df(spark, data, corpus.DOCUMENT_SCHEMA))
    deduplicated = drop_exact_duplicates(docs, min_hot_rows=min_hot_rows)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated) == [
        (*x, *corpus.CONFLICTING_COLUMN_NAMES)
        for x in [(None, "b"), (2, None), (5, "A")]
    ]


def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    text = when(col("id") % 3 == 0, "copy").otherwise(md5(col("id").cast("string")))
    docs = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        marked = mark_exact_duplicates(docs).withColumn("task", spark_partition_id())
        marked = marked.toArrow().to_pandas()
    duplicates = marked[marked.doc_id % 3 == 0]
    assert set(zip(duplicates.keep_id, duplicates.group_size)) == {(0, 10_000)}
    assert marked.kept.sum() == 20_001
    assert marked.task.value_counts().max() < 6_000


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(corpus.make_documents(spark, [])).count() == 0
