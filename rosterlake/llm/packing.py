"""Online bin packing of tokenized documents into windows using the sum-of-squares algorithm.

A histogram counts the open windows at each fill level. Each piece is placed to minimize the sum of
the squared counts (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing"), which keeps
a range of gap sizes open for later pieces to fill exactly. Each task packs documents as it reads
them, so there is no shuffle and no skew from hot sources or keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from rosterlake.llm.encoding import BATCH_BYTES, broadcast_tokenizer, get_worker_encoder
from rosterlake.llm.frames import select_texts
from rosterlake.llm.ragged import bounded_batches

_ID_BYTES = 4
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_INT32_MAX = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings. ``window`` is the sequence length in tokens.

    Open windows are flushed at the end of a task and, to bound memory, whenever their number
    exceeds ``max_open``. On flush, gaps of at least ``min_gap`` tokens are filled with pieces from
    the emptiest windows, split as needed.
    """

    window: int = 2048
    min_gap: int = 16
    max_open: int = 8192

    def __post_init__(self):
        if min(self.window, self.min_gap, self.max_open) < 1:
            raise ValueError("window, min_gap and max_open must be positive")


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, stored as little-endian ``uint32``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        """Return a new piece with this piece's tokens in the range ``[start, end)``."""
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class SumOfSquaresPacker:
    """Online bin packer that accepts pieces one at a time and buffers finished windows."""

    def __init__(self, settings: PackingSettings):
        self._settings = settings
        self.counts = np.zeros(settings.window + 1, np.int32)
        self._open: list[list[list[Piece]]] = [[] for _ in range(settings.window)]
        self._open_count = 0
        self._finished: list[list[Piece]] = []

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding ``length`` tokens minimizes the sum of squares.

        Level 0 means a new window. Ties go to the highest level.
        """
        max_level = self._settings.window - length
        source_counts = self.counts[: max_level + 1]
        target_counts = self.counts[length:]
        deltas = np.where(
            source_counts > 0, 2 * (target_counts - source_counts) + 2, _INT32_MAX
        )
        deltas[0] = 2 * target_counts[0] + 1
        # Full windows do not contribute to the sum of squares.
        deltas[max_level] -= 1
        return max_level - int(deltas[::-1].argmin())

    def add(self, piece: Piece) -> None:
        """Add a piece to the best window. The piece must not exceed the window length."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self._settings.window:
            self._finished.append(window)
            return
        self._open[level].append(window)
        self.counts[level] += 1
        self._open_count += 1
        if self._open_count > self._settings.max_open:
            self.close()

    def close(self) -> None:
        """Flush all open windows, filling gaps in the fullest with tokens from the emptiest."""
        levels = np.repeat(np.arange(len(self.counts)), self.counts)
        windows = [self._take(level) for level in levels[::-1].tolist()]
        next_index = 0
        while next_index < len(windows):
            window, next_index = windows[next_index], next_index + 1
            gap = self._settings.window - sum(piece.length for piece in window)
            while gap >= self._settings.min_gap and next_index < len(windows):
                piece = windows[-1].pop()
                if piece.length > gap:
                    windows[-1].append(piece.part(gap, piece.length))
                elif not windows[-1]:
                    windows.pop()
                window.append(piece.part(0, gap))
                gap -= window[-1].length
        self._finished += windows

    def take_finished(self) -> list[list[Piece]]:
        """Return the windows finished since the last call and clear the buffer."""
        finished, self._finished = self._finished, []
        return finished

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self._open_count -= 1
        return self._open[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and return one row per packed piece.

    A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total. It is placed at ``offset`` in ``sequence_id``, and ``ids`` holds
    its tokens as little-endian ``uint32``. Long documents are split into full windows plus a
    remainder. Null or empty text produces only the end id. Every row is treated as a document, even
    with a null or duplicate id. Other columns are ignored, and empty input produces empty output.

    Packing depends on row order within each partition, so it is deterministic across retries for
    input read from files. Write shuffled input to storage first.
    """
    pack_fn = partial(
        _pack_partition,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id,
        settings,
    )
    schema = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"
    return select_texts(docs).mapInArrow(pack_fn, schema)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = PackingSettings.window
) -> DataFrame:
    """Build one training row per ``sequence_id``, with ``ids`` and piece ``lengths`` for masking.

    ``ids`` is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("tokens")
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(window)
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    pad_bytes = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        rpad(token_ids, padded_length * _ID_BYTES, pad_bytes).alias("ids"),
        col("pieces.length").alias("lengths"),
    )


def _pack_partition(
    tokenizer: Broadcast,
    end_id: int,
    settings: PackingSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    sequence_id = TaskContext.get().partitionId() << 32
    for windows in _iter_packed_windows(tokenizer, end_id, settings, batches):
        rows = []
        for window in windows:
            offset = 0
            for piece in window:
                placement = (
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
                rows.append((piece.doc_id, *placement, piece.ids))
                offset += piece.length
            sequence_id += 1
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)


def _iter_packed_windows(
    tokenizer: Broadcast,
    end_id: int,
    settings: PackingSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[list[Piece]]]:
    packer = SumOfSquaresPacker(settings)
    for batch in bounded_batches(batches, "text", BATCH_BYTES):
        encoded = get_worker_encoder(tokenizer).encode(batch["text"], end_id)
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded.rows()):
            for start in range(0, len(ids), settings.window):
                chunk = ids[start : start + settings.window]
                packer.add(Piece(doc_id, len(ids), start, chunk.tobytes()))
        yield packer.take_finished()
    packer.close()
    yield packer.take_finished()
