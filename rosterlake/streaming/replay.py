"""Replay stored rows through a streaming query in caller-defined micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterlake import storage
from rosterlake.sources.datasets import append_segment, stream_files

ZERO_TRIGGER_INTERVAL = "0 seconds"


def replay(
    batches: Sequence[DataFrame],
    input_folder: str,
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Run ``start_query(stream, trigger=...)`` with one micro-batch per DataFrame.

    Each batch is appended to ``input_folder`` only after the query has processed all available
    data, so a query that resumes on the same folder finishes its backlog first.
    """
    spark = batches[0].sparkSession
    storage.make_folder(spark, input_folder)
    stream = stream_files(spark, batches[0].schema, input_folder, whole_backlog=True)
    query = start_query(stream, trigger=ZERO_TRIGGER_INTERVAL)
    try:
        for batch_df in batches:
            query.processAllAvailable()
            append_segment(batch_df, input_folder)
        query.processAllAvailable()
    finally:
        query.stop()
