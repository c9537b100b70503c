"""Register SQL views over the users table and sync its catalog partition list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlake.schemas import STRING, schema_of
from rosterlake.sources.outputs import replace_table
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.layout import TableLayout
from rosterlake.table.snapshot import Snapshot
from rosterlake.table.users import to_view_rows
from rosterlake.table.versions import get_compacted_rows, get_current_rows

VIEW_NAMES = ("users", "users_ro", "users_rt")

PARTITION_LIST_LAYOUT = TableLayout(
    schema=schema_of(partition_path=STRING, country=STRING, state=STRING, city=STRING),
    record_key=("partition_path",),
)

_VIEW_SUMMARY_SQL = """
    SELECT '{view}' AS view_name, coalesce(sum(row_count), 0) AS row_count,
           count(*) AS partition_count, max(newest_ingestion) AS newest_ingestion
    FROM (SELECT count(*) AS row_count, max(ingestion_time) AS newest_ingestion
          FROM {view} GROUP BY country, state, city)
"""


def register_table(snapshot: Snapshot) -> None:
    """Register temporary views over ``snapshot``. Register a newer snapshot to see later commits.

    ``users_rt`` and ``users`` are the real-time view; ``users_ro`` is the read-optimized view.
    Queries that filter on location columns read only the matching partitions.
    """
    _register_views(snapshot.realtime(single_scan=True), snapshot.read_optimized())


def register_history(versions: DataFrame, commits: DataFrame) -> None:
    """Register the three users views from DataFrames of row versions and commits."""
    _register_views(get_current_rows(versions), get_compacted_rows(versions, commits))


def _register_views(realtime_df: DataFrame, read_optimized_df: DataFrame) -> None:
    for name, df in zip(VIEW_NAMES, (realtime_df, read_optimized_df, realtime_df)):
        to_view_rows(df).createOrReplaceTempView(name)


def summarize_views(spark: SparkSession) -> DataFrame:
    """Check that the three views are in the catalog and return their row and partition counts."""
    registered_views = spark.sql(f"SHOW TABLES LIKE '{'|'.join(VIEW_NAMES)}'").collect()
    if missing := set(VIEW_NAMES) - {view.tableName for view in registered_views}:
        raise LookupError(f"the catalog does not list {', '.join(sorted(missing))}")
    return spark.sql(
        "UNION ALL".join(_VIEW_SUMMARY_SQL.format(view=name) for name in VIEW_NAMES)
    )


def run_sql(
    spark: SparkSession, statement: str, output_folder: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement. With ``output_folder``, save the result there and read it back."""
    result_df = spark.sql(statement)
    return replace_table(result_df, output_folder) if output_folder else result_df


def sync_partitions(partitions: DataFrame, folder: str) -> int:
    """Add valid ``partitions`` missing from the list in ``folder`` and return the number added."""
    partition_list = KeyedTable(partitions.sparkSession, folder, PARTITION_LIST_LAYOUT)
    existing_df = partition_list.snapshot().realtime()
    new_df = partitions.filter(col("is_valid")).join(
        existing_df, "partition_path", "left_anti"
    )
    commit = partition_list.upsert(new_df)
    return commit.rows_written if commit else 0
