"""Streaming user counts per city, updated incrementally from the table's changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from rosterlake.maintenance.compaction import INFREQUENT_POLICY
from rosterlake.operators.latest import latest
from rosterlake.schemas import (
    INT,
    LONG,
    PLACE,
    STRING,
    TIMESTAMP,
    VERSION_ORDER,
    schema_of,
)
from rosterlake.streaming.batches import DEFAULT_TRIGGER, cached, start_foreach_batch
from rosterlake.table.journal import BatchId
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.layout import TableLayout
from rosterlake.table.settings import DYNAMIC_BUCKET_SETTINGS

_PLACE_COLUMNS = dict.fromkeys(PLACE, STRING)
_USER_LOCATIONS_LAYOUT = TableLayout(
    schema_of(
        id=STRING,
        **_PLACE_COLUMNS,
        emails=INT,
        ingestion_time=TIMESTAMP,
        version_id=LONG,
    ),
    record_key=("id",),
    order_by=VERSION_ORDER,
)
_COUNTS_LAYOUT = TableLayout(
    schema_of(**_PLACE_COLUMNS, user_count=LONG, with_email=LONG),
    record_key=PLACE,
    combine={"user_count": F.sum, "with_email": F.sum},
)


class CityCounts:
    """Counts each user once, at the location of their latest version.

    A newer version increments its location's count and decrements that of the user's stored
    location. Late-arriving older versions have no effect. User locations are stored in size-bounded
    buckets, and a batch reads only the buckets for its ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._homes = KeyedTable(
            spark, f"{folder}/homes", _USER_LOCATIONS_LAYOUT, DYNAMIC_BUCKET_SETTINGS
        )
        self._counts = KeyedTable(spark, f"{folder}/counts", _COUNTS_LAYOUT)

    def start(
        self, versions: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the query, or resume from ``checkpoint``."""
        changes = versions.withColumn("emails", col("email").isNotNull().cast("int"))
        return start_foreach_batch(
            changes.select(*_USER_LOCATIONS_LAYOUT.schema.names),
            self._apply,
            checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the counts for locations with at least one user as of the latest batch."""
        counts = self._counts.snapshot().realtime().select(*_COUNTS_LAYOUT.schema.names)
        return counts.filter(col("user_count") > 0)

    def _apply(self, changes: DataFrame, batch_id: BatchId) -> None:
        with cached(latest(changes, ["id"], VERSION_ORDER)) as batch_locations:
            stored_locations = self._homes.snapshot().realtime_for(
                batch_locations, ["id"]
            )
            # Upsert counts first so a replay after a crash cannot derive them from updated locations.
            self._counts.upsert(
                _compute_count_deltas(stored_locations, batch_locations), batch=batch_id
            )
            self._homes.upsert(batch_locations, batch=batch_id)
        INFREQUENT_POLICY.run(self._counts)
        INFREQUENT_POLICY.run(self._homes)


def _compute_count_deltas(
    stored_locations: DataFrame, batch_locations: DataFrame
) -> DataFrame:
    """Emit +1 for the location of each newer version and -1 for the stored location, if any."""
    location_struct = struct(struct(*VERSION_ORDER).alias("version"), *PLACE, "emails")

    def build_delta(side: str, sign: int) -> Column:
        email_delta = (col(f"{side}.emails") * sign).alias("with_email")
        location_columns = [col(f"{side}.{name}").alias(name) for name in PLACE]
        return struct(*location_columns, lit(sign).alias("user_count"), email_delta)

    return (
        batch_locations.select("id", location_struct.alias("new"))
        .join(stored_locations.select("id", location_struct.alias("old")), "id", "left")
        .filter(col("old").isNull() | (col("new.version") > col("old.version")))
        .select(inline(array(build_delta("new", 1), build_delta("old", -1))))
        .filter(col("country").isNotNull())
    )
