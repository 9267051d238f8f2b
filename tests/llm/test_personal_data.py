"""PII detection and redaction tests. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re

import pytest

from odograph.llm import queries
from odograph.llm.personal_data import BASE_RECOGNISERS, detect_pii, redact_pii
from tests.llm import corpus
from tests.support import make_df, records, rows

CARD = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_digits = "".join(
        str(x * (1 + n % 2)) for n, x in enumerate(reversed(extract_digits(match)))
    )
    return (
        16 <= len(extract_digits(match)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts, **options):
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    result = records(detect_pii(docs, **options))
    return [[tuple(span.values()) for span in row["spans"]] for row in result]


def test_sample_matches_reference_regexes_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    result = queries.personal_data_spans(spark, sample_dir)
    assert not corpus.runs_python(result) and "Exchange" not in corpus.physical_plan(
        result
    )
    expected = []
    for doc in corpus.read_stored_rows(sample_dir):
        spans = plain_spans(doc["text"])
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert rows(result.drop("spans")) == sorted(expected)


def test_fuzzed_texts_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        CARD,
        "a@b.c",
        "10.0.0.1",
        "+49 30 1234567",
        "256",
        "007",
        *" .-+@_(a1\né\U0001f69a",
    ]
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(1500)
    ] + corpus.EDGE_CASE_TEXTS
    result = detect_spans(spark, texts, recognisers=BASE_RECOGNISERS)
    assert [[span[:3] for span in spans] for spans in result] == list(
        map(plain_spans, texts)
    )


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "é 1.2.3.4" * 30_000,
    ]
    _, _, email_spans, ip_spans = result = detect_spans(spark, texts)
    assert list(map(len, result)) == [0, 0, 1, 30_000]
    assert (email_spans[0][:3], ip_spans[-1][:3]) == (
        ("email", 0, 400_003),
        ("ip", 269_993, 270_000),
    )


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": ["iban"],
        "pay DE88 3704 0044 0532 0130 00 now": [],
        "from 2001:db8::8a2e:370:7334.": ["ipv6"],
        "at 12:30:45": [],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 000-45-6789": [],
        "part 123-45-6789": [],
        "Amex 3782 822463 10005": ["short_card"],
        "Amex 3782 822463 10006": [],
        "about 3782 822463 10005": [],
        "(202) 555-0143 is my Téléphone": ["local_phone"],
        "phone order 202 555 0143": [],
    }
    assert [
        [span[0] for span in spans] for spans in detect_spans(spark, cases)
    ] == list(cases.values())


def test_context_window_extends_past_adjacent_matches(spark):
    # The numbers are synthetic test data.
    cases = {
        "phone: 202 555 0143 or 202 555 0199": "phone: <LOCAL_PHONE> or <LOCAL_PHONE>",
        "202 555 0143 or 202 555 0199 by fax": "<LOCAL_PHONE> or <LOCAL_PHONE> by fax",
        "Amex (exp 12/25): 3782 822463 10005": "Amex (exp 12/25): <SHORT_CARD>",
        "é SSN 000-45-6789, 123-45-6789": "é SSN 000-45-6789, <SSN>",
    }
    assert list(map(len, detect_spans(spark, cases))) == [
        text.count("<") for text in cases.values()
    ]
    redacted = records(redact_pii(corpus.make_documents(spark, cases)))
    assert [row["text"] for row in redacted] == list(cases.values())


def test_context_window_is_40_characters_regardless_of_byte_width(spark):
    phone_number = "202 555 0143"  # Synthetic test data.
    cases = {
        f"{filler * 99} {left}{filler * gap}{right} {filler * 99}": int(gap == 37)
        for filler in ",§€\U0001f69a"
        for left, right in (("fax", phone_number), (phone_number, "fax"))
        for gap in (37, 38)
    }
    assert list(map(len, detect_spans(spark, cases))) == list(cases.values())


def test_context_adjusts_base_score_without_dropping_span(spark):
    result = detect_spans(spark, ["server 1.2.3.4", "at 1.2.3.4", "version 1.2.3.4"])
    assert [spans[0][3] for spans in result] == pytest.approx([0.95, 0.6, 0.25])


def test_redaction_merges_overlapping_spans_and_preserves_rows_without_pii(spark):
    duplicate_row = (1, f"é {CARD}, \U0001f69a a@b.org", 0)
    data = [
        duplicate_row,
        duplicate_row,
        (None, "x1.2.3.4@b.org 1.1.1.1", None),
        (2, None, 7),
        (3, "", 7),
    ]
    docs = corpus.with_conflicting_columns(
        make_df(spark, data, f"{corpus.DOCUMENT_SCHEMA}, size bigint")
    )
    redacted = redact_pii(docs, length_column="size")
    assert redacted.dtypes == docs.dtypes
    expected = [
        (None, "<EMAIL> <IP>", 12),
        *[(1, "é <CARD>, \U0001f69a <EMAIL>", 19)] * 2,
    ]
    assert rows(redacted) == [
        (*row, *corpus.CONFLICTING_COLUMN_NAMES) for row in expected + data[3:]
    ]


def test_empty_input_returns_no_rows(spark):
    assert detect_spans(spark, []) == []
