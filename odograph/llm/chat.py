"""Format conversations as training text with a loss mask, and parse the formatted text.

Spark escapes, orders and numbers the turns, and groups them into parts of bounded size. The
closures of a compiled template then render each part. To handle skew, a very large conversation
is numbered in slices and rendered across multiple tasks.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from odograph.llm.chat_templates import (
    TURN_FIELDS,
    RenderBuffer,
    CompiledTemplate,
    compile_template,
)
from odograph.operators.sequences import Sequences, count_of

TURNS_PER_PART = 256

CHATML_START = "<|im_start|>"
CHATML_END = "<|im_end|>"
CHATML_TEMPLATE = """
{%- for message in messages -%}
    {{ start + message.role + '\\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ end + '\\n' }}
{%- endfor -%}
{% if add_generation_prompt %}{{ start + 'assistant\\n' }}{% endif -%}
"""

_PARTS_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: int, end: int>>"
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)
_ROWS_PER_BATCH = 500


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the control strings reserved for it.

    A control string inside a role or text is escaped by inserting a backslash after its first
    character. One is added even if backslashes are already there, so escaping is reversible.
    """

    template: CompiledTemplate
    control_strings: tuple[str, ...]

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._places(), r"\\")

    def unescape(self, text: str) -> str:
        return re.sub(self._places() + r"\\", "", text) if "\\" in text else text

    def _places(self) -> str:
        escaped_parts = (
            map(re.escape, (control[0], control[1:]))
            for control in self.control_strings
        )
        patterns = (rf"(?<={first})(?=\\*+{rest})" for first, rest in escaped_parts)
        return f"(?:{'|'.join(patterns) or '(?!)'})"


def build_chatml_format(add_generation_prompt: bool = False) -> ChatFormat:
    """Build the ChatML format, with loss computed on assistant message content."""
    template = compile_template(
        CHATML_TEMPLATE,
        start=CHATML_START,
        end=CHATML_END,
        add_generation_prompt=add_generation_prompt,
    )
    return ChatFormat(template, (CHATML_START, CHATML_END))


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part`` (zero-based), ``text`` and ``loss_spans`` (code point offsets into
    the part's text, end exclusive). Concatenating the parts in order gives the full conversation;
    most conversations have only one part.

    A null role or text is treated as empty, and texts are never truncated. Duplicate rows count as
    separate turns. Null turn numbers sort last, and ties are broken by role and then by the text's
    MD5. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input produces empty output.
    """
    role, text = (coalesce(make_valid_utf8(name), lit("")) for name in ("role", "text"))
    escaped = turns.select(
        col("conv_id").cast("long"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        chat_format.escape(role).alias("role"),
        md5(text).alias("digest"),
        chat_format.escape(text).alias("content"),
        # Tiebreaker for identical rows, so that even a heavily duplicated row can be sliced.
        monotonically_increasing_id().alias("copy"),
    )
    order_cols = ["is_unnumbered", "turn", "role", "digest", "copy"]
    sequences = Sequences.of(escaped, ["conv_id"], order_cols)
    numbered = sequences.so_far(number=count_of()).overall(total=count_of()).rows
    row_number = col("number")
    turn = struct(row_number - 1, "role", "content", row_number == col("total"))
    parts = numbered.groupBy(
        "conv_id", floor((row_number - 1) / turns_per_part).alias("part")
    ).agg(sort_array(collect_list(turn)).alias("turns"))
    return _map_rows(
        parts,
        lambda rows: (_render_part(x, chat_format.template) for x in rows),
        _PARTS_SCHEMA,
    )


def _render_part(part: dict, template: CompiledTemplate) -> tuple:
    output = RenderBuffer()
    for index, role, content, is_last in map(dict.values, part["turns"]):
        if index == 0:
            template.opening({}, output)
        template.turn(
            dict(zip(TURN_FIELDS, (role, content, index, index == 0, is_last))), output
        )
        if is_last:
            template.closing({}, output)
    return part["conv_id"], part["part"], "".join(output.parts), output.generated


def compute_chatml_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted ChatML and compute per-conversation counts and checksums for auditing.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of every role and text, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (of the unescaped text in the loss spans) and
    ``formatted_chars``. Hashing is sequential, so one task streams a conversation part by part.
    """
    unescape = build_chatml_format().unescape

    def digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for text, spans in map(itemgetter("text", "loss_spans"), parts):
            formatted_chars += len(text)
            for turn in text.split(f"{CHATML_END}\n")[:-1]:
                n_turns += 1
                turns_hash.update(
                    f"{unescape(turn.removeprefix(CHATML_START))}\n".encode()
                )
            for loss_text in (
                unescape(text[span["start"] : span["end"]]) for span in spans
            ):
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(parts: Iterator[dict]) -> Iterator[tuple]:
        return (
            digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_rows(sorted_parts, digest_partition, _DIGESTS_SCHEMA)


def _map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows, as dicts, through a function that yields tuples."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_py() for batch in batches for record in batch.to_struct_array()
        )
        for results in batched(partition_fn(records), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(map_batches, schema)
