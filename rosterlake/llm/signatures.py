"""Generate prefix-filter signatures from token combinations; similar sets always share at least one.

Tokens are ordered from rare to frequent and assigned to frequency classes. The rarest class is
indexed by single tokens, the next by pairs and the next by triples, because combinations of frequent
tokens are more selective (Wang et al., "Local Similarity Search for Unstructured Text"). Each class
is hash-partitioned into groups and tokens combine only within a group, so a set has about as many
signatures as tokens, regardless of its size.

If a prefix has ``n`` tokens from a group of class ``k`` and another set shares no combination of
them, that set lacks at least ``n - k + 1`` of them. The prefix is extended until these counts sum to
more tokens than a similar set could lack.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from rosterlake.llm.hashing import combine_hashes
from rosterlake.llm.ragged import ranges, run_start_mask


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching shingle sets with a Jaccard similarity of at least ``percent``.

    Each shingle has ``shingle_words`` words. ``class_frequencies`` lists the document frequency
    thresholds between token classes, each rounded up to a power of two. The classes affect the cost
    of a join, never its result.
    """

    shingle_words: int = 5
    percent: int = 75
    class_frequencies: tuple[int, ...] = (64, 8192)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    @property
    def threshold(self) -> Fraction:
        """The minimum similarity as an exact fraction."""
        return Fraction(self.percent, 100)


def generate_signatures(
    tokens: np.ndarray, levels: np.ndarray, set_size: int, settings: SimilaritySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of a set's signatures and the maximum matching set size (``reach``) for each.

    ``tokens`` are those of the set's ``set_size`` tokens that also occur elsewhere, in about
    ``2 ** levels`` documents. Two matching sets share a signature for which each set's size is
    within the other's maximum.
    """
    order = np.lexsort((tokens, levels))
    tokens = tokens[order]
    frequencies = 2.0 ** levels[order]
    classes = 1 + np.searchsorted(settings.class_frequencies, frequencies, "right")
    min_match_size = math.ceil(settings.threshold * set_size)
    # Both sets in a pair must form the same groups, so use the smaller set's size band.
    for band in range(min_match_size.bit_length() - 1, set_size.bit_length()):
        band_min_size = max(min_match_size, 2**band)
        yield from _generate_band_signatures(
            tokens, classes, set_size, band, band_min_size, settings
        )


def _generate_band_signatures(
    tokens: np.ndarray,
    classes: np.ndarray,
    set_size: int,
    band: int,
    min_match_size: int,
    settings: SimilaritySettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    group_count = _groups_per_class(2**band, settings)
    if not group_count:
        classes, group_count = np.ones_like(classes), 1
    group_ids = classes * group_count + (tokens % np.uint64(group_count)).astype(
        np.int64
    )
    group_order = np.argsort(group_ids, kind="stable")
    positions = np.arange(len(tokens))
    group_starts = np.maximum.accumulate(
        np.where(run_start_mask(group_ids[group_order]), positions, 0)
    )

    completes_signature = np.empty(len(tokens), bool)
    completes_signature[group_order] = (
        positions - group_starts >= classes[group_order] - 1
    )
    # Upper bound on the overlap if the first shared signature ends at this token.
    max_overlap = len(tokens) - (np.cumsum(completes_signature) - completes_signature)
    max_match_sizes = (
        max_overlap * (100 + settings.percent) // settings.percent - set_size
    )[group_order]

    tokens = tokens[group_order]
    classes = classes[group_order]
    in_prefix = completes_signature[group_order] & (max_match_sizes >= min_match_size)
    for arity in set(classes[in_prefix].tolist()):
        last_indices = current_indices = np.flatnonzero(in_prefix & (classes == arity))
        signatures = combine_hashes(tokens[last_indices], np.uint64(band))
        for _ in range(arity - 1):
            choice_counts = current_indices - group_starts[current_indices]
            current_indices = ranges(group_starts[current_indices], choice_counts)
            last_indices = np.repeat(last_indices, choice_counts)
            signatures = combine_hashes(
                np.repeat(signatures, choice_counts), tokens[current_indices]
            )
        yield signatures.view(np.int64), max_match_sizes[last_indices]


def _groups_per_class(min_set_size: int, settings: SimilaritySettings) -> int:
    """Return the largest group count that guarantees matching sets of this size share a combination."""
    # A group of class k can contain k - 1 shared tokens without producing a shared combination.
    slack = sum(range(len(settings.class_frequencies) + 1))
    return (math.ceil(settings.threshold * min_set_size) - 1) // slack if slack else 0
