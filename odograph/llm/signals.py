"""Text metrics used by the quality rules and weak labellers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from odograph.llm.expressions import WORD_PATTERN, let, extract_matches

# Characters that are common in markup and spam, and rare in prose.
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class TextMetrics:
    """Metrics over a text and its words. Each is a column expression, evaluated only where used."""

    characters: Column
    words: Column

    @property
    def n_words(self) -> Column:
        return _size(self.words)

    @property
    def word_chars(self) -> Column:
        """Total number of code points in all words."""
        return length(concat_ws("", self.words)).cast("long")

    @property
    def n_distinct_words(self) -> Column:
        return _size(array_distinct(self.words))

    @property
    def n_stutters(self) -> Column:
        """Number of words that repeat the previous word."""
        return _size(
            F.filter(self.words, lambda word, i: word == get(self.words, i - 1))
        )

    @property
    def n_symbols(self) -> Column:
        return self.count(SYMBOL_PATTERN)

    @property
    def n_capitals(self) -> Column:
        return self.count(r"\p{Lu}")

    @property
    def n_non_letters(self) -> Column:
        """Number of characters in words that are neither letters nor combining marks."""
        return self.count(r"[^\p{L}\p{M}\x20\x09-\x0D]")

    @property
    def n_lines(self) -> Column:
        """Number of non-blank lines."""
        return _size(self._lines)

    @property
    def n_dup_lines(self) -> Column:
        """Number of non-blank lines that duplicate an earlier line."""
        return let(
            self._lines, lambda lines: _size(lines) - _size(array_distinct(lines))
        )

    @property
    def n_repeat_words(self) -> Column:
        """Number of words covered by repeated trigrams, including the first occurrence."""

        def get_trigram(start: Column) -> list[Column]:
            return [self.words[start + offset] for offset in range(3)]

        def pack_hash_and_start(start: Column) -> Column:
            return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

        def format_trigram(packed: Column) -> Column:
            start = packed.bitwiseAND(2**32 - 1).cast("int")
            return concat_ws(" ", *get_trigram(start), start)

        def get_word_positions(formatted_trigram: Column) -> Column:
            start = substring_index(formatted_trigram, " ", -1).cast("int")
            return F.array(start, start + 1, start + 2)

        # Packed longs sort much faster than structs. Compare the words only where hashes match.
        starts = sequence(lit(0), size(self.words) - 3)
        candidates = _find_duplicates_by_prefix(
            transform(starts, pack_hash_and_start), lambda x: shiftright(x, 32)
        )
        duplicates = _find_duplicates_by_prefix(
            transform(candidates, format_trigram), lambda x: substring_index(x, " ", 3)
        )
        covered_positions = array_distinct(
            flatten(transform(duplicates, get_word_positions))
        )
        return when(size(self.words) > 3, _size(covered_positions)).otherwise(0)

    def count(self, pattern: str) -> Column:
        return regexp_count(self.characters, lit(pattern)).cast("long")

    @property
    def _lines(self) -> Column:
        return F.filter(
            split(self.characters, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )


def apply_text_metrics(
    text: Column, build_expr: Callable[[TextMetrics], Column]
) -> Column:
    """Build an expression over the metrics of ``text``, splitting it once. Null counts as empty."""
    characters = coalesce(text, lit(""))
    return let(
        extract_matches(characters, WORD_PATTERN),
        lambda words: build_expr(TextMetrics(characters, words)),
    )


def _size(array: Column) -> Column:
    return size(array).cast("long")


def _find_duplicates_by_prefix(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the array elements that share their prefix with another element."""

    def filter_adjacent_duplicates(sorted_items: Column, keys: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda _, i: (keys[i] == get(keys, i - 1)) | (keys[i] == get(keys, i + 1)),
        )

    def find_duplicates(sorted_items: Column) -> Column:
        return let(
            transform(sorted_items, get_prefix),
            lambda keys: filter_adjacent_duplicates(sorted_items, keys),
        )

    return let(sort_array(items), find_duplicates)
