"""Export a users view for consumers that do not read the table directly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterlake.functions.places import matches_location
from rosterlake.functions.records import to_single_line
from rosterlake.schemas import USER_FIELDS
from rosterlake.sources.lines import write_records
from rosterlake.sources.outputs import replace_table


def export_partition(
    users: DataFrame, country: str, state: str, city: str, folder: str
) -> DataFrame:
    """Overwrite the snapshot in ``folder`` with one partition of ``users`` and read it back."""
    partition_df = users.filter(matches_location(country, state, city))
    return replace_table(partition_df.select(*USER_FIELDS, "ingestion_time"), folder)


def export_json_lines(users: DataFrame, folder: str) -> str:
    """Overwrite ``folder`` with JSON Lines records ready for publishing and return their path."""
    return write_records(
        users.withColumn("address", to_single_line(col("address"))), folder
    )
