"""Quality rule tests. The low-quality texts are synthetic."""

from pyspark.sql.functions import array, raise_error

from odograph.llm import definitions, quality_rules, queries
from odograph.llm.documents import read
from odograph.llm.quality_rules import (
    RULES,
    Rule,
    order_rules_by_efficiency,
    drop_rejected,
    build_rule_report,
)
from odograph.llm.signals import apply_text_metrics
from tests.llm import corpus
from tests.support import assert_same_rows, evaluate_column_function, make_df, rows

CLEAN_TEXT = corpus.generate_prose(1, 120)
LOW_QUALITY_TEXTS = {
    "too_short": corpus.generate_prose(2, 49),
    "repeated_phrases": " ".join([corpus.generate_prose(3, 30)] * 2),
    "symbols": CLEAN_TEXT.replace(" ", " # ", 30),
    "word_length": " ".join(word * 6 for word in CLEAN_TEXT.split()),
    "repeated_lines": "".join(f"{word}\nhome\nback\n" for word in CLEAN_TEXT.split()),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(str(number**3) for number in range(10, 130)),
}


def test_sample_matches_reference_sql_without_python_udfs_or_shuffle(spark, sample_dir):
    result = queries.quality_rule_verdicts(spark, sample_dir)
    assert not corpus.runs_python(result) and "Exchange" not in corpus.physical_plan(
        result
    )
    expected = corpus.run_sql(
        definitions.QUALITY_RULE_VERDICTS, read(spark, sample_dir)
    )
    assert_same_rows(result, expected)

    is_good = {
        label["doc_id"]: label["quality"]
        for label in corpus.read_stored_rows(sample_dir, "labels")
    }
    labelled_rows = [
        x for x in expected.to_pylist() if x["doc_id"] in is_good and x["n_words"] >= 50
    ]
    assert all(x["kept"] == is_good[x["doc_id"]] for x in labelled_rows)


def test_edge_case_texts_match_reference_sql(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        corpus.generate_prose(4, 150_000),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    assert_same_rows(
        build_rule_report(docs), corpus.run_sql(definitions.QUALITY_RULE_VERDICTS, docs)
    )


def test_each_rule_rejects_only_its_target_text(spark):
    def evaluate_rules(text):
        return apply_text_metrics(
            text, lambda metrics: array(*(rule.rejects(metrics) for rule in RULES))
        )

    flags = evaluate_column_function(
        spark,
        evaluate_rules,
        [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, corpus.generate_prose(5, 50)],
        "string",
    )
    failed_rules = [
        [rule.name for rule, rejects in zip(RULES, row) if rejects] for row in flags
    ]
    assert failed_rules == [*([name] for name in LOW_QUALITY_TEXTS), [], []]


def test_filtering_preserves_columns_duplicate_rows_and_null_ids(spark):
    data = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, CLEAN_TEXT),
        (2, None),
        (3, ""),
        (4, LOW_QUALITY_TEXTS["shouting"]),
    ]
    filtered_df = drop_rejected(
        corpus.with_conflicting_columns(make_df(spark, data, corpus.DOCUMENT_SCHEMA))
    )
    assert rows(filtered_df) == [
        (doc_id, CLEAN_TEXT, *corpus.CONFLICTING_COLUMN_NAMES)
        for doc_id in (None, 1, 1)
    ]


def test_orders_rules_by_marginal_rejections_per_unit_cost():
    outcomes = {
        (True, True, False): 40,
        (False, False, True): 10,
        (False, False, False): 50,
    }
    assert order_rules_by_efficiency(outcomes, costs=[2, 1, 3]) == [1, 2, 0]
    assert order_rules_by_efficiency(outcomes, costs=[9, 8, 1]) == [2, 1, 0]


def test_expensive_rule_with_no_rejections_is_ordered_last(spark):
    too_short_rule, repetition_rule = quality_rules.BASE_RULES
    docs = corpus.make_documents(spark, [CLEAN_TEXT, "short"])
    assert quality_rules.order_rules(docs, [repetition_rule, too_short_rule]) == [
        too_short_rule,
        repetition_rule,
    ]


def test_rule_evaluation_short_circuits_after_rejection(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "order_rules", lambda docs, rules, size: rules)
    raising_rule = Rule(
        "trap", lambda metrics: raise_error(metrics.characters).cast("boolean")
    )
    assert (
        drop_rejected(
            corpus.make_documents(spark, ["short"]), [RULES[0], raising_rule]
        ).count()
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert build_rule_report(corpus.make_documents(spark, [])).count() == 0
