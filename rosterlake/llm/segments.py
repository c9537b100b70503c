"""Split texts into overlapping segments such that identical windows share an anchor.

A window's anchor is its minimizer (the minimum hash of its n-grams), so it depends only on the
window's bytes. A segment is a run of consecutive windows with the same leftmost minimizer position.
Every window belongs to exactly one segment, and no segment contains the same window twice.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from rosterlake.llm.hashing import GOLDEN_GAMMA
from rosterlake.llm.ragged import Ragged

# Number of windows hashed per block, sized to keep the arrays in the CPU cache.
_BLOCK_SIZE = 2**15


class Segments(NamedTuple):
    """Parallel arrays of each segment's source row, byte range, anchor and content hash."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def cut_segments(texts: Ragged, window_size: int, gram: int) -> Iterator[Segments]:
    """Yield the segments of all texts in blocks. Texts shorter than ``window_size`` have none."""
    data = texts.values
    block_size = max(_BLOCK_SIZE, 2 * window_size)
    powers = np.cumprod(np.full(block_size + window_size, GOLDEN_GAMMA))
    inverse_powers = (
        np.cumprod(
            np.full(
                block_size + window_size, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64
            )
        )
        * GOLDEN_GAMMA
    )
    # Windows starting at or after a text's stop offset would cross into the next text.
    stops = np.maximum(texts.bounds[1:] - window_size + 1, texts.bounds[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = is_boundary[stops] = True

    block_start = 0
    total_windows = len(data) - window_size + 1
    while block_start < total_windows:
        num_windows = min(block_size, total_windows - block_start)
        prefix_sums = np.zeros(num_windows + window_size, np.uint64)
        np.cumsum(
            data[block_start : block_start + num_windows + window_size - 1]
            * powers[: len(prefix_sums) - 1],
            out=prefix_sums[1:],
        )
        gram_hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * inverse_powers[
            : len(prefix_sums) - gram
        ]
        minimizers = _sliding_minimum(gram_hashes, window_size - gram + 1)
        is_segment_start = is_boundary[block_start : block_start + num_windows].copy()
        is_segment_start[0] = True
        is_segment_start[1:] |= (minimizers[1:] != minimizers[:-1]) | (
            gram_hashes[: num_windows - 1] == minimizers[:-1]
        )
        segment_bounds = block_start + np.flatnonzero(is_segment_start)
        if block_start + num_windows == total_windows:
            segment_bounds = np.append(segment_bounds, total_windows)

        rows = np.searchsorted(texts.bounds, segment_bounds[:-1], "right") - 1
        in_bounds = segment_bounds[:-1] < stops[rows]
        rows = rows[in_bounds]
        starts = segment_bounds[:-1][in_bounds]
        lengths = np.diff(segment_bounds)[in_bounds] + window_size - 1
        anchors = minimizers[starts - block_start].view(np.int64)
        content_hashes = hash_substrings(data, starts, lengths)
        yield Segments(
            rows, starts - texts.bounds[rows], lengths, anchors, content_hashes
        )
        # The last segment may extend past this block, so start the next block with it.
        block_start = segment_bounds[-1]


def hash_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an ``int64`` hash of each byte range."""
    view = memoryview(data)
    substrings = map(
        view.__getitem__, map(slice, starts.tolist(), (starts + lengths).tolist())
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(starts)
    ).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
