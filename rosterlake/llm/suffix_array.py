"""Find maximal repeats in a batch of short strings using an enhanced suffix array.

Suffixes that share a prefix form a longest common prefix (LCP) interval. These intervals nest as a
tree, which is traversed bottom-up in one pass with a stack (Abouelhoda, Kurtz and Ohlebusch,
"Replacing suffix trees with enhanced suffix arrays"). An interval's prefix cannot be extended to the
right. If the bytes preceding its suffixes differ (it is left-diverse), it cannot be extended to the
left either: it is a maximal repeat, and the interval lists all its occurrences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rosterlake.llm.ragged import Ragged, ranges
from rosterlake.llm.segments import hash_substrings

# Sentinel for the preceding byte: marks the start of a string, or multiple distinct bytes.
DIVERSE = -1
# String terminator. This byte never occurs in valid UTF-8.
_TERMINATOR = 0xFF


class SuffixArray(NamedTuple):
    """Sorted suffixes, each with its LCP length against the previous suffix and its preceding byte."""

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray
    left: np.ndarray


class Occurrences(NamedTuple):
    """Locations of repeats. ``group`` is the hash of the repeat's bytes."""

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    group: np.ndarray


def build_suffix_array(
    strings: Ragged, string_ids: np.ndarray, offsets: np.ndarray
) -> SuffixArray:
    """Sort the given suffixes. The strings are short, so suffixes are compared in full."""
    suffix_width = int(strings.lengths.max()) + 1
    padded = np.full((len(strings.lengths), 2 * suffix_width), _TERMINATOR, np.uint8)
    padded[np.arange(2 * suffix_width) < strings.lengths[:, None]] = strings.values
    suffixes = sliding_window_view(padded, suffix_width, axis=1)[string_ids, offsets]
    order = np.argsort(suffixes.view(f"V{suffix_width}").ravel(), kind="stable")
    suffixes = suffixes[order]
    string_ids = string_ids[order]
    offsets = offsets[order]

    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(
        np.append(0, mismatches.argmax(axis=1)), strings.lengths[string_ids] - offsets
    )
    left_bytes = np.where(
        offsets > 0, padded[string_ids, offsets - 1].astype(np.int16), DIVERSE
    )
    return SuffixArray(string_ids, offsets, lcp, left_bytes)


def iter_diverse_intervals(
    lcp: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, end)`` for each left-diverse LCP interval."""
    stack = [[0, 0, DIVERSE]]
    for position, (length, left_byte) in enumerate(zip([*lcp[1:], 0], left_bytes)):
        start = position
        while length < stack[-1][0]:
            interval_length, start, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else DIVERSE
            if left_byte == DIVERSE:
                yield interval_length, start, position + 1
        if length > stack[-1][0]:
            stack.append([length, start, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = DIVERSE


def find_maximal_repeats(
    strings: Ragged, array: SuffixArray, min_length: int
) -> Occurrences:
    """Return all occurrences of maximal repeats of at least ``min_length``, ordered by string."""
    candidates, intervals = _scan_lcp_intervals(array, min_length)
    lengths, interval_starts, interval_ends = (
        np.array(intervals, np.int64).reshape(-1, 3).T
    )
    string_ids = array.string[candidates]
    offsets = array.offset[candidates]
    byte_starts = strings.bounds[string_ids[interval_starts]] + offsets[interval_starts]
    group_ids = hash_substrings(strings.values, byte_starts, lengths)
    suffix_indices = ranges(interval_starts, interval_ends - interval_starts)
    counts = interval_ends - interval_starts
    columns = (
        string_ids[suffix_indices],
        offsets[suffix_indices],
        np.repeat(lengths, counts),
        np.repeat(group_ids, counts),
    )
    order = np.lexsort(columns[2::-1])
    return Occurrences(*(column[order] for column in columns))


def longest_maximal_repeats(array: SuffixArray, min_length: int) -> np.ndarray:
    """Return the length of the longest maximal repeat at the start of each suffix, or 0 if none.

    The longest covers the shorter ones, whose occurrences can be quadratic in the number of strings.
    """
    candidates, intervals = _scan_lcp_intervals(array, min_length)
    innermost_lengths = np.zeros(len(candidates), np.int64)
    repeat_lengths = np.zeros(len(array.common), np.int64)
    for length, start, end in reversed(intervals):
        innermost_lengths[start:end] = length
    repeat_lengths[candidates] = innermost_lengths
    return repeat_lengths


def _scan_lcp_intervals(
    array: SuffixArray, min_length: int
) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Return candidate suffixes for maximal repeats, and their left-diverse intervals bottom-up."""
    lcp = np.where(array.common < min_length, 0, array.common)
    # Skip outermost intervals with a single preceding byte: no nested interval can be left-diverse.
    outer_interval_ids = np.cumsum(lcp == 0)
    is_left_diverse = (lcp > 0) & (
        (array.left != np.roll(array.left, 1)) | (array.left == DIVERSE)
    )
    candidates = np.flatnonzero(
        np.isin(outer_interval_ids, outer_interval_ids[is_left_diverse])
    )
    return candidates, list(
        iter_diverse_intervals(
            lcp[candidates].tolist(), array.left[candidates].tolist()
        )
    )
