"""Pipeline integration tests. The test documents, including the email address, are synthetic."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

import corpus_pipeline
from odograph.storage import materialize
from tests.llm import corpus
from tests.support import make_df, rows


def stage_results(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, ""), name)
    return results


def test_each_stage_applies_its_transform_and_preserves_schema(spark):
    text = corpus.generate_prose(1, 200)
    pii_prefix = corpus.generate_prose(2, 100)
    data = [
        (1, text),
        (1, text),
        (2, text.title()),
        (3, f"{text} more"),
        (4, None),
        (5, ""),
    ]
    data += [
        (6, "spam " * 99),
        (7, f"{pii_prefix} a@b.org"),
        (None, corpus.generate_prose(3, 30_000)),
    ]
    docs = make_df(spark, data, corpus.DOCUMENT_SCHEMA).withColumn(
        "n_chars", lit(None).cast("long")
    )
    docs = corpus.with_conflicting_columns(docs)

    *filtered_dfs, packed_df = stage_results(spark, docs).values()
    assert all(result.dtypes == docs.dtypes for result in filtered_dfs)
    assert [
        [doc_id for (doc_id,) in rows(result, "doc_id")] for result in filtered_dfs
    ] == [
        [None, 1, 1, 2, 3, 7],
        [None, 1, 3, 7],
        [None, 1, 7],
        [None, 1, 7],
    ]
    redacted = rows(filtered_dfs[-1], "doc_id", "text", "n_chars")[1:]
    assert redacted == [
        (1, text, None),
        (7, f"{pii_prefix} <EMAIL>", len(pii_prefix) + 8),
    ]
    assert rows(packed_df.filter("piece = 0"), "doc_id") == [(None,), (1,), (7,)]


def test_all_stages_handle_empty_input(spark):
    assert all(
        df.isEmpty()
        for df in stage_results(spark, corpus.make_documents(spark, [])).values()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_output_is_unchanged_by_task_retries(spark, name, stage):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    texts = [
        corpus.generate_prose(i % 20, 80) for i in range(40)
    ] + corpus.EDGE_CASE_TEXTS
    docs = corpus.make_documents(spark, texts).coalesce(2)
    failing_df = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert rows(stage(spark, failing_df, "")) == rows(stage(spark, docs, ""))


def test_existing_output_path_raises_before_reading_input(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_sequences(spark, str(tmp_path / "missing"), str(tmp_path))


def test_sample_drops_low_quality_and_retains_distinct_good_documents(
    spark, sample_dir
):
    packed_ids = {
        doc_id for (doc_id,) in rows(corpus_pipeline.run(spark, sample_dir), "doc_id")
    }
    texts = {doc["doc_id"]: doc["text"] for doc in corpus.read_stored_rows(sample_dir)}
    labels = corpus.read_stored_rows(sample_dir, "labels")
    good_ids = {
        x["doc_id"]
        for x in labels
        if x["quality"] and len(texts[x["doc_id"]].split()) >= 50
    }
    assert packed_ids.isdisjoint(x["doc_id"] for x in labels if not x["quality"])
    assert len(packed_ids & good_ids) > 0.8 * len(good_ids)
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
