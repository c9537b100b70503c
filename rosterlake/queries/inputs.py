"""Shared input readers and table setup helpers for queries."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.sources.datasets import read_dataset
from rosterlake.storage import allocate_scratch_folder
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.loads import import_history, import_versions
from rosterlake.table.settings import TableSettings
from rosterlake.table.users import open_users_table


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored row versions and the commits that wrote them."""
    versions_df = read_dataset(spark, data_dir, "user_versions")
    return versions_df, read_dataset(spark, data_dir, "table_commits")


def create_users_table(
    spark: SparkSession,
    data_dir: str,
    global_key: bool = False,
    settings: TableSettings = TableSettings(),
) -> KeyedTable:
    """Create a users table with the current row versions in its base files."""
    table = open_users_table(spark, allocate_scratch_folder(spark, "users"), settings)
    import_versions(
        table, read_dataset(spark, data_dir, "user_versions"), global_key=global_key
    )
    return table


def create_table_with_pending_versions(
    spark: SparkSession, data_dir: str, settings: TableSettings = TableSettings()
) -> KeyedTable:
    """Create a users table with compacted versions in base files and the rest as pending deltas."""
    table = open_users_table(spark, allocate_scratch_folder(spark, "users"), settings)
    import_history(table, *read_history(spark, data_dir))
    return table
