"""Vectorized 64-bit hashing of words and word sequences for batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rosterlake.llm.ragged import Ragged

# The golden-ratio increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective ``uint64`` mix with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    for other in others:
        hashes = mix64(hashes * GOLDEN_GAMMA + other)
    return hashes


def split_words(texts: pa.Array, strip_chars: str = "") -> tuple[Ragged, pa.Array]:
    """Return each text's dictionary-encoded word indices, and the batch's vocabulary.

    Words are split on ASCII whitespace, with ``strip_chars`` trimmed from both ends.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    dict_array = word_lists.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_trim(dict_array.dictionary, strip_chars)
        if strip_chars
        else dict_array.dictionary
    )
    word_ids = dict_array.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(
        (pc.binary_length(vocabulary).to_numpy() == 0)[word_ids]
    )
    return (
        Ragged(
            np.delete(word_ids, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        ),
        vocabulary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the ``uint64`` hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
