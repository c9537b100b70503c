"""The users table: keyed by ``id`` and partitioned by country, state and city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlake.functions.places import partition_path
from rosterlake.schemas import (
    LONG,
    PLACE,
    TIMESTAMP,
    USER_COLUMNS,
    USER_FIELDS,
    VERSION_SCHEMA,
    schema_of,
)
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.layout import TableLayout
from rosterlake.table.settings import TableSettings

# Identify a row's source; the columns of other sources are null. Nulls sort lowest, so ties on
# event time resolve in this order of precedence: log message, decoded update, imported version.
_LINEAGE_COLUMNS = dict.fromkeys(
    ("log_partition", "log_offset", "update_id", "version_id"), LONG
)

USERS_LAYOUT = TableLayout(
    schema=schema_of(
        **USER_COLUMNS,
        ingestion_time=TIMESTAMP,
        event_time=TIMESTAMP,
        **_LINEAGE_COLUMNS,
    ),
    record_key=("id",),
    partition_by=PLACE,
    order_by=("event_time", *_LINEAGE_COLUMNS),
    lookup_columns=("id",),
)
# A table that keeps every version of every user.
ARCHIVE_LAYOUT = TableLayout(
    VERSION_SCHEMA, record_key=("id", "version_id"), partition_by=PLACE
)


def open_users_table(
    spark: SparkSession,
    folder: str,
    settings: TableSettings = TableSettings(),
    *,
    must_exist: bool = False,
) -> KeyedTable:
    """Open the users table in ``folder``. With no commits it is empty; raise if ``must_exist``."""
    table = KeyedTable(spark, folder, USERS_LAYOUT, settings)
    if must_exist and table.journal.head().commit_no == 0:
        raise FileNotFoundError(f"there is no table in {folder}")
    return table


def to_table_rows(df: DataFrame) -> DataFrame:
    """Add the users table's ordering columns to cleaned, timestamped records.

    For messages, ``event_time`` is ``log_time``, so the merge result does not depend on batch
    boundaries or log replays. For other records it is ``ingestion_time``.
    """
    existing_columns = set(df.columns)
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in _LINEAGE_COLUMNS.items()
        if name not in existing_columns
    }
    event_time = col("log_time" if "log_time" in existing_columns else "ingestion_time")
    return df.withColumns({**missing_columns, "event_time": event_time})


def to_view_rows(df: DataFrame) -> DataFrame:
    """Select the public columns: the user fields, ``ingestion_time`` and ``partition_path``."""
    return df.select(
        *USER_FIELDS, "ingestion_time", partition_path().alias("partition_path")
    )


def to_version_rows(df: DataFrame) -> DataFrame:
    """Convert stored rows to report input, exposing ``event_time`` as ``ingestion_time``."""
    return df.select(
        "version_id", col("event_time").alias("ingestion_time"), *USER_FIELDS
    )
