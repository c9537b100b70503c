"""Streaming hourly counts of messages, active users and first-time users per country."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from rosterlake.functions.dates import HOUR_SECONDS, interval_start
from rosterlake.functions.places import clean_place
from rosterlake.maintenance.compaction import INFREQUENT_POLICY
from rosterlake.schemas import (
    LONG,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    STRING,
    TIMESTAMP,
    schema_of,
)
from rosterlake.sources.messages import decode_messages
from rosterlake.streaming.batches import DEFAULT_TRIGGER, cached, start_foreach_batch
from rosterlake.table.journal import BatchId
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.layout import TableLayout
from rosterlake.table.settings import DYNAMIC_BUCKET_SETTINGS

_HOURLY_KEY = ("hour_start", "country")
_COUNT_COLUMNS = ("message_count", "user_count", "first_time_users")

# A visit groups all messages with the same user, hour and country.
_VISITS_LAYOUT = TableLayout(
    schema_of(
        id=STRING, hour_start=TIMESTAMP, country=STRING, first_message=MESSAGE_POSITION
    ),
    record_key=("id", *_HOURLY_KEY),
    combine={"first_message": F.min},
)
_COUNTS_LAYOUT = TableLayout(
    schema_of(
        hour_start=TIMESTAMP, country=STRING, **dict.fromkeys(_COUNT_COLUMNS, LONG)
    ),
    record_key=_HOURLY_KEY,
    combine=dict.fromkeys(_COUNT_COLUMNS, F.sum),
)


class HourlyArrivals:
    """Maintains exact hourly counts, assigning late messages to the hour of their ``log_time``.

    A late message can move a user's first visit to an earlier hour, so each batch produces signed
    count deltas, computed from the stored visits of the users in that batch.
    Visits are stored in size-bounded buckets, and a batch reads only the buckets for its ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._visits = KeyedTable(
            spark, f"{folder}/visits", _VISITS_LAYOUT, DYNAMIC_BUCKET_SETTINGS
        )
        self._counts = KeyedTable(spark, f"{folder}/counts", _COUNTS_LAYOUT)

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the query, or resume from ``checkpoint``. Messages without an id are dropped."""
        arrivals = decode_messages(messages, ["id", "country"]).select(
            "id",
            interval_start(col("log_time"), HOUR_SECONDS).alias("hour_start"),
            clean_place(col("country")).alias("country"),
            struct(*MESSAGE_ORDER).alias("message"),
        )
        valid_arrivals = arrivals.filter(col("id").isNotNull())
        return start_foreach_batch(valid_arrivals, self._apply, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the counts per hour and country as of the latest batch."""
        return self._counts.snapshot().realtime().select(*_COUNTS_LAYOUT.schema.names)

    def _apply(self, arrivals: DataFrame, batch_id: BatchId) -> None:
        aggregated_df = arrivals.groupBy(*_VISITS_LAYOUT.key).agg(
            F.min("message").alias("first_message"), count("*").alias("message_count")
        )
        with cached(aggregated_df) as batch_visits:
            stored_visits = self._visits.snapshot().realtime_for(batch_visits, ["id"])
            # Upsert counts first so a replay after a crash cannot derive them from updated visits.
            self._counts.upsert(
                _compute_count_deltas(stored_visits, batch_visits), batch=batch_id
            )
            self._visits.upsert(batch_visits, batch=batch_id)
        INFREQUENT_POLICY.run(self._counts)
        INFREQUENT_POLICY.run(self._visits)


def _compute_count_deltas(
    stored_visits: DataFrame, batch_visits: DataFrame
) -> DataFrame:
    """Compute the signed change to the hourly counts for each visit, given a batch of visits."""
    previous_df = stored_visits.select(
        *_VISITS_LAYOUT.schema.names, col("first_message").alias("known_first")
    )
    merged_df = (
        previous_df.unionByName(batch_visits, allowMissingColumns=True)
        .groupBy(*_VISITS_LAYOUT.key)
        .agg(
            F.min("first_message").alias("first_message"),
            F.min("known_first").alias("known_first"),
            coalesce(F.sum("message_count"), lit(0)).alias("message_count"),
        )
    )

    def flag_first_visit(position_column: str) -> Column:
        # Each user's window has one row per hour and country, regardless of message volume.
        earliest_position = F.min(position_column).over(Window.partitionBy("id"))
        return when(col(position_column) == earliest_position, 1).otherwise(0)

    return merged_df.select(
        *_HOURLY_KEY,
        "message_count",
        col("known_first").isNull().cast("int").alias("user_count"),
        (flag_first_visit("first_message") - flag_first_visit("known_first")).alias(
            "first_time_users"
        ),
    )
