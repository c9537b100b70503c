"""Track log throughput in ten-second intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from rosterlake.functions.dates import interval_start, to_utc_date
from rosterlake.functions.places import partition_path, with_clean_places
from rosterlake.maintenance.compaction import INFREQUENT_POLICY
from rosterlake.operators.blocked import BlockedWindow
from rosterlake.schemas import LONG, STRING, TIMESTAMP, USER_KEY, schema_of
from rosterlake.sources.messages import decode_messages
from rosterlake.sources.outputs import replace_table
from rosterlake.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch
from rosterlake.table.journal import BatchId
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.layout import TableLayout

INTERVAL_SECONDS = 10

_COUNTS_LAYOUT = TableLayout(
    schema_of(
        batch_start=TIMESTAMP,
        partition_path=STRING,
        message_count=LONG,
        without_id=LONG,
    ),
    record_key=("batch_start", "partition_path"),
    combine={"message_count": F.sum, "without_id": F.sum},
)


class IngestProgress:
    """Counts messages by ``log_time`` interval and partition, including arbitrarily late data."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tallies = KeyedTable(spark, f"{folder}/tallies", _COUNTS_LAYOUT)
        self._report_folder = f"{folder}/report"

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the message count query, or resume it from ``checkpoint``."""
        increments = with_clean_places(decode_messages(messages, USER_KEY)).select(
            interval_start(col("log_time"), INTERVAL_SECONDS).alias("batch_start"),
            partition_path().alias("partition_path"),
            lit(1).alias("message_count"),
            col("id").isNull().cast("int").alias("without_id"),
        )
        return start_foreach_batch(increments, self._apply, checkpoint, trigger)

    def write_report(self) -> DataFrame:
        """Overwrite the report with the result of :meth:`read` as a plain table and read it back."""
        return replace_table(self.read(), self._report_folder)

    def read(self) -> DataFrame:
        """Return interval counts as of the last batch, numbered by time, with a running total."""
        intervals = (
            self._tallies.snapshot()
            .realtime()
            .groupBy("batch_start")
            .agg(
                F.sum("message_count").alias("message_count"),
                F.sum("without_id").alias("without_id"),
                count("*").alias("partition_count"),
            )
        )
        window = BlockedWindow(
            [], ["batch_start"], unix_date(to_utc_date(col("batch_start")))
        )
        return window.apply(
            intervals,
            position=window.running_sum(lit(1)),
            running_total=window.running_sum(col("message_count")),
        ).select(
            "batch_start",
            (col("position") - 1).alias("batch_no"),
            "message_count",
            "without_id",
            "partition_count",
            "running_total",
        )

    def _apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._tallies.upsert(batch_df, batch=batch)
        INFREQUENT_POLICY.run(self._tallies)
