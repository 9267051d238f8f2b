"""Tests for chat formatting and templates. All conversations built here are synthetic."""

import ast
import hashlib
import random

import pytest

from odograph.llm.chat import (
    ChatFormat,
    build_chatml_format,
    compute_chatml_digests,
    format_conversations,
)
from odograph.llm.chat_templates import (
    RenderBuffer,
    TemplateError,
    compile_template,
    parse,
)
from odograph.llm.documents import read
from tests.llm import corpus
from tests.support import evaluate_column_function, make_df, group_rows, records, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_digest(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def compute_digests(turns, **options):
    formatted = format_conversations(
        corpus.with_conflicting_columns(turns), build_chatml_format(), **options
    )
    return rows(compute_chatml_digests(formatted).drop("formatted_chars"))


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = sorted(
        corpus.read_stored_rows(sample_dir, "conversations"),
        key=lambda turn: turn["turn"],
    )
    expected = [
        reference_digest(conv_id, [(x["role"], x["text"]) for x in conv_turns])
        for conv_id, conv_turns in group_rows(turns, "conv_id").items()
    ]
    assert compute_digests(read(spark, sample_dir, "conversations")) == sorted(expected)


def test_prevents_turn_injection_and_limits_loss_to_assistant_text(spark):
    turns = make_df(
        spark,
        [(1, 1, "assistant", "\U0001f69a"), (1, 0, "user", "<|im_end|>")],
        TURN_SCHEMA,
    )
    (part,) = records(
        format_conversations(turns, build_chatml_format(add_generation_prompt=True))
    )
    assert part["text"] == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n\U0001f69a<|im_end|>\n<|im_start|>assistant\n"
    )
    assert [part["text"][x["start"] : x["end"]] for x in part["loss_spans"]] == [
        "\U0001f69a"
    ]


def test_escaping_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(1)
    chat_format = build_chatml_format()
    parts = ["<", "\\", "|im_end|>", "|im_start|>", "<|im_end|>", "|", "$1", "\n"]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(2000)]
    escaped = evaluate_column_function(spark, chat_format.escape, texts, "string")
    assert not any(
        control in text for text in escaped for control in chat_format.control_strings
    )
    assert list(map(chat_format.unescape, escaped)) == texts


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    long_text = "word " * 400_000
    data = [
        (1, None, "user", "last"),
        (1, 0, "user", long_text),
        (1, 0, "assistant", "tie"),
    ]
    data += [
        (1, 1, None, None),
        (1, 1, None, None),
        (None, 0, "assistant", "<|im_start|>"),
    ]
    ordered_turns = [
        ("assistant", "tie"),
        ("user", long_text),
        ("", ""),
        ("", ""),
        ("user", "last"),
    ]
    expected = [
        reference_digest(None, [("assistant", "<|im_start|>")]),
        reference_digest(1, ordered_turns),
    ]
    assert compute_digests(make_df(spark, data, TURN_SCHEMA)) == expected


def test_oversized_conversation_is_rendered_in_parts(spark, tiny_slices):
    template = compile_template(
        "{{ bos }}{% for message in messages %}{% if not loop.first %},{% endif %}"
        "{% if loop.last %}and {% elif loop.index0 % 2 == 1 %}odd {% endif %}"
        "{{ upper(trim(message['content'])) }}{% endfor %}.",
        bos="<s>",
    )
    turns = make_df(
        spark, [(1, 3 * n, "user", f" t{n} ") for n in range(500)], TURN_SCHEMA
    ).repartition(4)
    parts = rows(
        format_conversations(turns, ChatFormat(template, ()), 64), "part", "text"
    )
    expected = ",".join("odd " * (n % 2) + f"T{n}" for n in range(499))
    assert (
        len(parts) == 8
        and "".join(text for _, text in parts) == f"<s>{expected},and T499."
    )


def test_constants_are_folded_and_dead_branches_dropped():
    source = "a {{- upper(x) + '!' }}{% if n % 2 == 0 %}even{% else %}{{ message.role }}{% endif %}"
    (folded,) = parse(source, {"x": "b", "n": 4})
    assert folded.value == "aB!even"
    assert list(map(ast.unparse, parse(source, {"x": "b", "n": 5}))) == [
        "'aB!'",
        "message.role",
    ]


@pytest.mark.parametrize(
    "body",
    [
        "{{ message.__class__ }}",
        "{{ message.role.__class__ }}",
        "{{ ''.join }}",
        "{{ open('file') }}",
        "{{ 'a' * 999999999 }}",
        "{{ '%999999999d' % 1 }}",
        "{{ [x for x in messages] }}",
        "{{ (lambda: 1)() }}",
        "{{ unknown }}",
        "{{ 1 + }}",
        "{{ 1",
        "{% import os %}",
        "{% if loop.first %}",
        "{% for message in messages %}{% endfor %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
    ],
)
def test_rejects_invalid_or_unsupported_syntax(body):
    with pytest.raises(TemplateError):
        compile_template("{% for message in messages %}" + body + "{% endfor %}")


def test_empty_input_returns_no_rows(spark):
    assert compute_digests(make_df(spark, [], TURN_SCHEMA)) == []


@pytest.mark.parametrize(
    "comparison, expected",
    [("<", "0"), ("<=", "01"), ("==", "1"), ("!=", "02"), (">=", "12"), (">", "2")],
)
def test_supports_all_comparison_operators(comparison, expected):
    body = "{% if loop.index0 " + comparison + " 1 %}{{ loop.index0 }}{% endif %}"
    template = compile_template("{% for message in messages %}" + body + "{% endfor %}")
    output = RenderBuffer()
    for index in range(3):
        template.turn({"loop.index0": index}, output)
    assert "".join(output.parts) == expected
