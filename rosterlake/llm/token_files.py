"""Store a tokenized corpus as flat files that a trainer can memory-map.

Documents are sorted by ``doc_id`` and split into parts, each with three little-endian files:

* ``<part>.bin``: all token ids, as ``uint16`` if the vocabulary fits, otherwise as ``uint32``;
* ``<part>.idx``: the ``uint64`` start offset of each document, followed by the final end offset;
* ``<part>.ids``: the ``int64`` id of each document.

The Parquet table ``manifest`` lists the parts with their base offsets, the cumulative token and
document counts of the preceding parts. It is written last and references only the output of
successful tasks, so failed or retried tasks cannot corrupt the result.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from rosterlake import storage
from rosterlake.llm.encoding import BATCH_BYTES, broadcast_tokenizer, get_worker_encoder
from rosterlake.llm.frames import staged, select_texts
from rosterlake.llm.ragged import Ragged, bounded_batches, iter_bounded_slices

_PART_SCHEMA = (
    "task long, part string, id_bytes long, docs long, null_ids long, tokens long"
)
_TOKENS_PER_READ = 2**21


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write to a new folder and return its manifest.

    A null or empty text produces a document containing only ``end_id``. Rows are not deduplicated.
    Null ids sort first, and rows with the same id are ordered by a hash of their text. Empty input
    produces an empty manifest. Other columns are ignored. Raises ``FileExistsError`` if the folder
    already contains a corpus.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    storage.make_folder(spark, folder)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    write_part = partial(
        _write_part, storage.qualify_path(spark, folder), tokenizer, end_id
    )
    # An unpartitioned window is safe here because there is only one row per part.
    running_window = Window.orderBy("task").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_columns = {
        "part_no": row_number().over(running_window) - 1,
        "doc_base": F.sum("docs").over(running_window) - col("docs"),
        "token_base": F.sum("tokens").over(running_window) - col("tokens"),
    }
    with staged(
        sorted_docs.mapInArrow(write_part, _PART_SCHEMA), "token-parts"
    ) as parts:
        return storage.write_table(
            parts.withColumns(offset_columns).drop("task"), f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, one task per part.

    ``start`` is the document's token offset in the corpus; ``ids`` are little-endian ``uint32``.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartitionById(max(manifest.count(), 1), "part_no").mapInArrow(
        partial(_read_parts, storage.qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path. Local files are memory-mapped; others use range reads."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _write_part(
    folder: str, tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = bounded_batches(batches, "text", BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    encoder = get_worker_encoder(tokenizer)
    id_bytes = 2 if max(encoder.id_limit, end_id + 1) <= 2**16 else 4
    partition_id = TaskContext.get().partitionId()
    part_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:8]}"
    filesystem, path = _resolve_filesystem(f"{folder}/{part_name}")
    doc_count = null_id_count = token_count = 0
    with (
        filesystem.open_output_stream(f"{path}.bin") as token_file,
        filesystem.open_output_stream(f"{path}.idx") as offset_file,
        filesystem.open_output_stream(f"{path}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            token_ids = encoder.encode(batch["text"], end_id)
            token_file.write(token_ids.values.astype(f"<u{id_bytes}"))
            offset_file.write((token_count + token_ids.bounds[1:]).astype("<u8"))
            id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            doc_count += len(batch)
            null_id_count += batch["doc_id"].null_count
            token_count += len(token_ids.values)
    part_stats = {
        "id_bytes": id_bytes,
        "docs": doc_count,
        "null_ids": null_id_count,
        "tokens": token_count,
    }
    yield pa.RecordBatch.from_pylist(
        [{"task": partition_id, "part": part_name, **part_stats}]
    )


def _read_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{part['part']}"
        offsets = _read_array_range(f"{path}.idx", "<u8", 0, part["docs"] + 1).astype(
            np.int64
        )
        doc_ids = pa.array(
            _read_array_range(f"{path}.ids", "<i8", 0, part["docs"]),
            mask=np.arange(part["docs"]) < part["null_ids"],
        )
        for doc_slice in iter_bounded_slices(np.diff(offsets), _TOKENS_PER_READ):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            raw_ids = _read_array_range(
                f"{path}.bin", f"<u{part['id_bytes']}", bounds[0], bounds[-1]
            )
            token_ids = Ragged(raw_ids.astype("<u4"), bounds - bounds[0])
            yield pa.record_batch(
                [
                    doc_ids[doc_slice],
                    part["token_base"] + bounds[:-1],
                    token_ids.lengths,
                    token_ids.to_binary(),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def _read_array_range(path: str, dtype: str, start: int, end: int) -> np.ndarray:
    filesystem, path = _resolve_filesystem(path)
    item_size = np.dtype(dtype).itemsize
    with filesystem.open_input_file(path) as source:
        source.seek(start * item_size)
        return np.frombuffer(
            source.read_buffer((end - start) * item_size), dtype, end - start
        )
