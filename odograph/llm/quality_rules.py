"""Rule-based quality filtering as a short-circuit cascade, using only built-in functions.

A document is rejected by the first rule it fails, and later rules are not evaluated for it. Each
rule is profiled on a sample to measure its cost and which documents it rejects, and the rules are
ordered by rejections per second. The order affects performance, never the result.

Apart from the sample, this is one scan without a shuffle.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from odograph.functions.columns import all_of, alias_columns
from odograph.llm.documents import bounded_sample, select_texts
from odograph.llm.expressions import WORD_PATTERN, let, extract_matches
from odograph.llm.signals import TextMetrics, apply_text_metrics
from odograph.storage import cached

SAMPLE_DOCS = 2_000
MIN_WORDS = 50

# Timings below this are indistinguishable from job startup overhead.
_MIN_COST_SECONDS = 0.002

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate on text metrics. It must evaluate to true or false, never null."""

    name: str
    rejects: Callable[[TextMetrics], Column]


def _exceeds_percent(percent: int, count: Column, total: Column) -> Column:
    return 100 * count > percent * total


BASE_RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text: _exceeds_percent(50, text.n_repeat_words, text.n_words),
    ),
)
STYLE_RULES = (
    Rule("symbols", lambda text: _exceeds_percent(10, text.n_symbols, text.n_words)),
    Rule(
        "word_length",
        lambda text: ~text.word_chars.between(2 * text.n_words, 15 * text.n_words),
    ),
    Rule(
        "repeated_lines",
        lambda text: _exceeds_percent(50, text.n_dup_lines, text.n_lines),
    ),
    Rule(
        "shouting", lambda text: _exceeds_percent(50, text.n_capitals, text.word_chars)
    ),
    Rule(
        "few_letters",
        lambda text: _exceeds_percent(50, text.n_non_letters, text.word_chars),
    ),
)
RULES = BASE_RULES + STYLE_RULES


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_docs: int = SAMPLE_DOCS
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged.

    Each row is evaluated independently on its full text, so duplicates get the same result and ids
    may be null. Null text has no words, like empty text. Empty input gives empty output.
    """
    ordered_rules = order_rules(docs, rules, sample_docs)
    return docs.filter(
        apply_text_metrics(col("text"), lambda text: _passes_rules(text, ordered_rules))
    )


def build_rule_report(
    docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES, sample_docs: int = SAMPLE_DOCS
) -> DataFrame:
    """Report the main text metrics and the filter result for each row.

    Returns ``doc_id``, the metrics ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (see :class:`TextMetrics`), ``base_failed`` (fails any of :data:`BASE_RULES`)
    and ``kept`` (passes both the base rules and ``rules``). Edge cases are handled as in
    :func:`drop_rejected`; all metrics are 0 for null or empty text. Other columns are ignored.
    """
    ordered_rules = order_rules(docs, rules, sample_docs)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )

    def build_row(text: TextMetrics) -> Column:
        def add_flags(metrics: Column) -> Column:
            # The struct has the attributes that the base rules read, so nothing is computed twice.
            passes_base = _passes_rules(metrics, BASE_RULES)
            flags = {
                "base_failed": ~passes_base,
                "kept": passes_base & _passes_rules(text, ordered_rules),
            }
            return struct(
                *alias_columns({name: metrics[name] for name in metric_names} | flags)
            )

        return let(
            struct(
                *alias_columns({name: getattr(text, name) for name in metric_names})
            ),
            add_flags,
        )

    return docs.select(
        "doc_id", inline(array(apply_text_metrics(col("text"), build_row)))
    )


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_docs: int = SAMPLE_DOCS
) -> list[Rule]:
    """Order the rules to minimise evaluation cost, profiled on about ``sample_docs`` documents."""
    if len(rules) < 2:
        return list(rules)
    sample = bounded_sample(select_texts(docs), sample_docs, partitions=4)
    predicates = [
        rule.rejects(TextMetrics(col("text"), col("words"))) for rule in rules
    ]
    with cached(
        sample.withColumn("words", extract_matches(col("text"), WORD_PATTERN))
    ) as sample:
        outcome_counts = sample.groupBy(array(*predicates)).count().collect()
        baseline = min(_time_rule(sample, lit(False)) for _ in range(2))
        costs = [
            max(_time_rule(sample, predicate) - baseline, _MIN_COST_SECONDS)
            for predicate in predicates
        ]
    order = order_rules_by_efficiency(
        {tuple(rejected): count for rejected, count in outcome_counts}, costs
    )
    logger.info("order of rules: %s", ", ".join(rules[index].name for index in order))
    return [rules[index] for index in order]


def order_rules_by_efficiency(
    outcome_counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Order rule indices by rejections per unit cost, ignoring documents that earlier rules reject.

    ``outcome_counts`` maps each combination of per-rule rejection flags to its document count.
    """
    order, remaining = [], list(range(len(costs)))

    def compute_efficiency(rule_index: int) -> tuple[float, float]:
        rejections = sum(
            count for rejected, count in outcome_counts.items() if rejected[rule_index]
        )
        return rejections / costs[rule_index], -costs[rule_index]

    while remaining:
        best = max(remaining, key=compute_efficiency)
        order.append(best)
        remaining.remove(best)
        outcome_counts = {
            rejected: count
            for rejected, count in outcome_counts.items()
            if not rejected[best]
        }
    return order


def _passes_rules(text: TextMetrics | Column, rules: Sequence[Rule]) -> Column:
    """Return whether the text passes all rules. Spark short-circuits the AND from left to right."""
    return all_of(~rule.rejects(text) for rule in rules)


def _time_rule(sample: DataFrame, predicate: Column) -> float:
    writer = sample.select(predicate).write.format("noop").mode("append")
    start = time.perf_counter()
    writer.save()
    return time.perf_counter() - start
