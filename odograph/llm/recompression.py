"""Assign each word window an anchor symbol that is the same for all occurrences of the window.

Based on Jeż, "Recompression: a simple and powerful technique for word equations" (2016). Each
level first merges every run of equal symbols into one symbol. It then partitions the alphabet into
left and right symbols and merges every adjacent left-right pair. A symbol's ``name`` is a hash of
its parts, so names are consistent across tasks without a shared dictionary.

Identical passages get the same parse except near their boundaries. To track exactly where, each
symbol carries its *extent*: the range of words inspected to build it. Any occurrence of those words
produces the same symbol.
"""

import math
from typing import NamedTuple

import numpy as np

from odograph.llm.blocks import combine_hashes

# Sentinel anchor for windows that contain no complete extent, such as those inside a long run.
NO_ANCHOR = 0

_INDEX_BITS = 32
_UNASSIGNED = np.iinfo(np.uint64).max


class ParsedSymbols(NamedTuple):
    """Each symbol's hash, start offset and inclusive extent bounds, as parallel arrays."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(word_hashes: np.ndarray, levels: int) -> ParsedSymbols:
    """Recompress a non-empty array of word hashes."""
    positions = np.arange(len(word_hashes))
    symbols = ParsedSymbols(word_hashes, positions, positions, positions)
    for level in range(levels):
        symbols = _merge_pairs(_merge_runs(symbols, word_hashes), level)
    return symbols


def find_anchors(word_hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor index of the window starting at each word, and the anchor hashes.

    The anchor is the top-level symbol with the smallest hash among those whose extent lies inside
    the window. Adjacent windows usually share an anchor. Index -1 maps to :data:`NO_ANCHOR`.
    """
    # Each level shrinks the parse by a quarter; top-level symbols span about 1/8 of a window.
    top = recompress(word_hashes, levels=max(0, round(math.log(window / 8, 4 / 3))))
    ranks = top.name >> _INDEX_BITS << _INDEX_BITS | np.arange(
        len(top.name), dtype=np.uint64
    )
    # A symbol fits in the window that starts at its extent and in the ``slack`` preceding windows.
    slack = np.minimum(window - 1 - (top.high - top.low), top.low)
    min_ranks = np.full(len(word_hashes), _UNASSIGNED, np.uint64)
    order = np.argsort(slack)
    slack = slack[order]
    low = top.low[order]
    ranks = ranks[order]
    for shift, first in enumerate(np.searchsorted(slack, np.arange(window))):
        np.minimum.at(min_ranks, low[first:] - shift, ranks[first:])

    # The extent's words repeat along with the symbol, so hashing them in reduces false matches.
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes)])
    context = prefix_sums.take(top.high + 1, mode="clip") - prefix_sums.take(
        top.low, mode="clip"
    )
    anchor_hashes = np.append(
        (combine_hashes(top.name, context) | 1).view(np.int64), NO_ANCHOR
    )
    anchor_indices = (min_ranks & (2**_INDEX_BITS - 1)).view(np.int64)
    return np.where(min_ranks == _UNASSIGNED, -1, anchor_indices), anchor_hashes


def _get_group_bounds(merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's first and last symbol index, given which symbols merge with the next."""
    boundaries = np.flatnonzero(~merges_with_next)
    return np.append(0, boundaries + 1), np.append(boundaries, len(merges_with_next))


def _get_extents(
    symbols: ParsedSymbols, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the extents of symbol ranges. Out-of-range symbols map to out-of-range words."""
    past_end = symbols.high[-1] + 1
    return np.append(symbols.low, -1)[first], np.append(symbols.high, past_end)[last]


def _merge_runs(symbols: ParsedSymbols, word_hashes: np.ndarray) -> ParsedSymbols:
    first, last = _get_group_bounds(symbols.name[:-1] == symbols.name[1:])
    hashes = symbols.name[first]
    start = symbols.start[first]
    runs = np.flatnonzero(last > first)
    hashes[runs] = combine_hashes(
        hashes[runs], (last[runs] - first[runs]).astype(np.uint64)
    )

    # A run ends where the next symbol differs; one word of that symbol is usually enough to tell.
    stop = np.append(start[1:], len(word_hashes))
    first_words = word_hashes[start]
    last_words = word_hashes[stop - 1]
    needs_previous = np.append(True, last_words[1:] == last_words[:-1])
    needs_next = np.append(first_words[:-1] == first_words[1:], True)
    low, high = _get_extents(symbols, first - needs_previous, last + needs_next)
    return ParsedSymbols(
        hashes, start, np.minimum(low, start - 1), np.maximum(high, stop)
    )


def _merge_pairs(symbols: ParsedSymbols, level: int) -> ParsedSymbols:
    is_left = (symbols.name & (1 << level)) > 0
    first, last = _get_group_bounds(is_left[:-1] & ~is_left[1:])
    hashes = symbols.name[first]
    pairs = np.flatnonzero(last > first)
    hashes[pairs] = combine_hashes(hashes[pairs], symbols.name[last[pairs]])
    # An unpaired symbol's extent includes the neighbour it could not be paired with.
    low, high = _get_extents(symbols, first - ~is_left[first], last + is_left[last])
    return ParsedSymbols(hashes, symbols.start[first], low, high)
