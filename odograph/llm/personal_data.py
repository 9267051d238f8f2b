"""Detect and redact PII using only built-in functions, without a shuffle.

For each kind of PII, a regex finds candidate spans, a validator such as a checksum confirms them,
and nearby context words raise or lower their scores.

The patterns use possessive quantifiers and are anchored to positions where a match can start. This
does not change what they match, but keeps Java's regex engine at linear time and constant stack
depth on long runs of letters or digits.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from odograph.functions.columns import alias_columns
from odograph.llm.expressions import let, extract_matches, prefix_scan

MIN_SCORE = 0.5

# Size of the context window on each side of a span, and the score adjustment for a context word.
_CONTEXT_WINDOW_CHARS = 40
_CONTEXT_WEIGHT = 0.35
# Words indicating that a nearby number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_MAX_CHARACTER_BYTES = 4

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class PiiRecogniser:
    """Detection rule for one kind of PII.

    Only texts that contain one of the characters in ``needs`` are searched for ``pattern``. A match
    validated by ``confirm`` gets the base ``score``, which ``context`` words boost. It is reported
    if it meets the minimum score, or regardless of score if ``always`` is set.
    """

    kind: str
    pattern: str
    needs: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    always: bool = False


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(match)


def passes_luhn(number: Column) -> Column:
    """Return whether the digits of ``number`` pass the Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(reverse(extract_matches(number, "[0-9]")), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), substring(account, 1, 4))
    return (
        aggregate(extract_matches(rotated, "[A-Z0-9]"), lit(0), update_remainder) == 1
    )


def _is_ipv4(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_ipv6(match: Column) -> Column:
    num_groups = regexp_count(match, lit("[0-9A-Fa-f]+"))
    num_double_colons = regexp_count(match, lit("::"))
    return ((num_double_colons == 0) & (num_groups == 8)) | (
        (num_double_colons == 1) & (num_groups < 8)
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


_DIGITS = "0123456789"
_IP_CONTEXT_WORDS = ("address", "client", "host", "ip", "login", "server")
_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

BASE_RECOGNISERS = (
    PiiRecogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        confirm=lambda match: lit(True),
        score=0.9,
        context=("contact", "correo", "courriel", "email", "mail"),
        always=True,
    ),
    PiiRecogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGITS,
        confirm=_is_ipv4,
        score=0.6,
        context=_IP_CONTEXT_WORDS,
        always=True,
    ),
    PiiRecogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs=_DIGITS,
        confirm=_card_validator(16, 19),
        score=0.75,
        context=_CARD_CONTEXT_WORDS,
        always=True,
    ),
    PiiRecogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="+",
        confirm=_digit_count_validator(8, 15),
        score=0.65,
        context=_PHONE_CONTEXT_WORDS,
        always=True,
    ),
)
RECOGNISERS = (
    *BASE_RECOGNISERS,
    PiiRecogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        needs=_DIGITS,
        confirm=passes_mod_97,
        score=0.9,
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    PiiRecogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+(?!:?\w)",
        needs=":",
        confirm=_is_ipv6,
        score=0.6,
        context=_IP_CONTEXT_WORDS,
    ),
    PiiRecogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs=_DIGITS,
        confirm=_is_valid_ssn,
        score=0.3,
        context=("security", "social", "ssn", "taxpayer"),
    ),
    PiiRecogniser(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs=_DIGITS,
        confirm=_card_validator(13, 15),
        score=0.3,
        context=_CARD_CONTEXT_WORDS,
    ),
    PiiRecogniser(
        "local_phone",
        r"[+(]?[0-9][\x20().0-9-]+[0-9]",
        needs=_DIGITS,
        confirm=lambda match: ~match.startswith("+")
        & _digit_count_validator(9, 11)(match),
        score=0.2,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognisers: Sequence[PiiRecogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in each row's full text.

    A span has ``kind``, ``start``, ``end`` (0-based code point offsets, end exclusive) and
    ``score`` (0 to 1). Spans are ordered by recogniser, then by start. Spans of the same kind never
    overlap, and a match that fails validation is not searched again for a shorter one.

    Null or empty text has no spans. Rows are processed independently, so ids may be null or
    duplicated. Other columns are ignored. Empty input gives empty output.
    """
    spans = _find_spans(col("text"), recognisers, min_score, length)
    return docs.select("doc_id", spans.alias("spans"))


def redact_pii(
    docs: DataFrame,
    recognisers: Sequence[PiiRecogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans found by :func:`detect_pii` with ``<KIND>``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Rows without spans, including
    those with null text, are unchanged. In redacted rows, ``length_column`` gets the new length.
    """
    text = col("text")
    spans = _find_spans(text, recognisers, min_score, octet_length)
    redacted = let(
        spans, lambda detected: when(size(detected) > 0, _redact_spans(text, detected))
    )
    rows = docs.select(struct("*").alias("row"), redacted.alias("redacted"))
    updates = {"text": col("redacted"), length_column: length("redacted")}
    columns = {name: col("row")[name] for name in docs.columns}
    columns |= {
        name: coalesce(updates[name], columns[name]) for name in updates if name
    }
    return rows.select(*alias_columns(columns))


def _find_spans(
    text: Column,
    recognisers: Sequence[PiiRecogniser],
    min_score: float,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return the spans from all recognisers, with offsets in the unit of ``length_fn``."""
    charsets = list(dict.fromkeys(recogniser.needs for recogniser in recognisers))

    def run_recognisers(has_chars: Column) -> Column:
        span_arrays = (
            when(
                has_chars[charsets.index(r.needs)],
                _find_recogniser_spans(r, text, min_score, length_fn),
            )
            for r in recognisers
        )
        return concat(
            *(coalesce(spans, array().cast(_SPANS_SCHEMA)) for spans in span_arrays)
        )

    return let(
        array(*(text.rlike(rf"[\Q{charset}\E]") for charset in charsets)),
        run_recognisers,
    )


def _find_recogniser_spans(
    recogniser: PiiRecogniser,
    text: Column,
    min_score: float,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return one recogniser's spans, or null. Offsets are derived from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_ends(size_fn: Callable[[Column], Column]) -> Column:
            strides = transform(
                matches, lambda match, i: size_fn(gaps[i]) + size_fn(match)
            )
            return prefix_scan(strides, operator.add)

        def build_span(bindings: Column, match: Column, i: Column) -> Column:
            end = bindings["ends"][i]
            byte_end = bindings["byte_ends"][i]
            context = _extract_context(
                bindings["data"], byte_end - octet_length(match), byte_end
            )
            fields = {
                "kind": lit(recogniser.kind),
                "start": end - length_fn(match),
                "end": end,
                "score": let(
                    context, lambda context_text: _score_match(recogniser, context_text)
                ),
            }
            return when(recogniser.confirm(match), struct(*alias_columns(fields)))

        def build_spans(bindings: Column) -> Column:
            return transform(matches, lambda match, i: build_span(bindings, match, i))

        offsets = {
            "ends": compute_ends(length_fn),
            "byte_ends": compute_ends(octet_length),
        }
        spans = let(
            struct(text.cast("binary").alias("data"), *alias_columns(offsets)),
            build_spans,
        )
        return F.filter(
            spans, lambda span: span["score"] >= (0 if recogniser.always else min_score)
        )

    def locate_if_any_valid(matches: Column) -> Column:
        spans = let(
            split(text, recogniser.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(exists(matches, recogniser.confirm), spans)

    return let(extract_matches(text, recogniser.pattern), locate_if_any_valid)


def _extract_context(text_bytes: Column, start: Column, end: Column) -> Column:
    """Return the characters around a span. Slicing by byte offset avoids scanning the text."""
    window_chars = lit(_CONTEXT_WINDOW_CHARS)
    max_bytes = lit(_CONTEXT_WINDOW_CHARS * _MAX_CHARACTER_BYTES)
    window_start = greatest(start - max_bytes, lit(0))
    before = substr(text_bytes, window_start + 1, start - window_start).cast("string")
    after = substr(text_bytes, end + 1, max_bytes).cast("string")
    return concat_ws(" ", right(before, window_chars), left(after, window_chars))


def _score_match(recogniser: PiiRecogniser, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    evidence = contains_any(recogniser.context) - contains_any(_NEGATIVE_CONTEXT_WORDS)
    score = F.round(recogniser.score + _CONTEXT_WEIGHT * evidence, 2)
    return least(greatest(score, lit(0.0)), lit(1.0))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Spans use byte offsets, which avoids scanning the text."""

    def replace_spans(
        text_bytes: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = substr(text_bytes, prev_end + 1, span["start"] - prev_end).cast(
                "string"
            )
            placeholder = format_string("<%s>", upper(span["kind"]))
            return when(span["start"] >= prev_end, concat(gap, placeholder))

        suffix = substr(text_bytes, element_at(max_ends, -1) + 1).cast("string")
        return concat_ws("", transform(sorted_spans, build_segment), suffix)

    def redact_sorted(sorted_spans: Column) -> Column:
        bindings = {
            "data": text.cast("binary"),
            "reached": prefix_scan(sorted_spans["end"], greatest),
        }
        return let(
            struct(*alias_columns(bindings)),
            lambda x: replace_spans(x["data"], sorted_spans, x["reached"]),
        )

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    return let(sort_array(transform(spans, to_sort_key)), redact_sorted)
