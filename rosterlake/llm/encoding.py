"""Encode batches of text into token ids using a ``tokenizers`` definition.

Byte-level BPE never merges across the boundaries set by its pre-tokenizer regex. Each batch is
therefore split at guaranteed boundaries, and only distinct segments missing from the worker's cache
are tokenized. The ids match those from tokenizing the full text, at a fraction of the cost.
"""

import json
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rosterlake.llm.ragged import Ragged

BATCH_BYTES = 2 * 2**20

_MAX_CACHE_BYTES = 80 * 2**20
_CACHE_ENTRY_OVERHEAD = 110
_PIECES_PER_CALL = 128


class Encoder:
    """Encodes texts without adding special tokens. Any in the input are treated as ordinary text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's ``uint32`` token ids followed by ``end_id``. Nulls are treated as empty."""
        ids = (
            self._encode_by_piece(texts) if self._may_cut else self._encode_whole(texts)
        )
        return Ragged.from_lengths(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.lengths + 1
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        sequences = [self._ids_of([text or ""]) for text in texts.to_pylist()]
        return Ragged.from_lengths(
            np.fromiter(chain(*sequences), np.uint32), list(map(len, sequences))
        )

    def _encode_by_piece(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of(texts)
        boundaries = _find_safe_boundaries(text_bytes)
        dict_array = (
            Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        segments = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._memo.get, segments), object, len(segments))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        encoded[cache_misses] = self._learn(segments[cache_misses])
        ids = Ragged.of(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices), np.uint32
        )
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(boundaries, text_bytes.bounds)]
        )

    def _learn(self, segments: np.ndarray) -> np.ndarray:
        """Return each segment's token ids as bytes and cache them, clearing the cache first if full."""
        id_batches = map(
            self._ids_of, batched(map(bytes.decode, segments), _PIECES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        end_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(sizes), "right"
        )
        encoded = (
            Ragged(ids, np.append(0, end_offsets))
            .to_binary()
            .to_numpy(zero_copy_only=False)
        )
        if self._memo_bytes > _MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        self._memo.update(zip(segments, encoded))
        self._memo_bytes += (
            sizes.sum() + ids.nbytes + _CACHE_ENTRY_OVERHEAD * len(segments)
        )
        return encoded

    def _ids_of(self, segments) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [list(segments)], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition (a few MB) so executors do not need a local copy."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(broadcast: Broadcast) -> Encoder:
    """Return this worker's encoder, stored in the broadcast value so its cache is reused across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_safe_boundaries(text_bytes: Ragged) -> np.ndarray:
    """Return byte offsets where the byte-level regex always splits, regardless of context."""
    data = text_bytes.values
    is_visible = (data > 0x20) & (data < 0x7F)
    is_alphanumeric = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    is_punctuation = is_visible & ~is_alphanumeric
    is_newline = data == ord("\n")
    # UTF-8 lead byte C3 covers the Latin-1 letters, plus the multiplication and division signs.
    is_alphanumeric[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    # Non-ASCII whitespace starts with lead byte C2, E1, E2 or E3.
    starts_visible_char = is_visible | ((data > 0xC2) & (data < 0xE1)) | (data > 0xE3)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_alphanumeric[:-1] & is_punctuation[1:]) | (
        is_visible[:-1] & is_newline[1:]
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & starts_visible_char[1:]
    is_boundary[text_bytes.bounds] = True
    return np.flatnonzero(is_boundary)
