"""Commands that build and query the users table's indexes."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rosterlake.cli.options import (
    OUTPUT,
    OPTIONAL_OUTPUT,
    TABLE,
    open_existing_table,
    option,
    save_if_requested,
)
from rosterlake.maintenance import key_filters, statistics
from rosterlake.schemas import PLACE, STRING, schema_of
from rosterlake.sources.datasets import read_parquet_with_schema
from rosterlake.sources.outputs import read_output
from rosterlake.table.index import read_saved_stats
from rosterlake.table.users import to_view_rows


@TABLE
@OUTPUT
def index(spark: SparkSession, args: Namespace) -> str:
    """Write column statistics for the base files and a Bloom filter of each partition's ids."""
    snapshot = open_existing_table(spark, args).snapshot()
    statistics.index_base_files(snapshot, f"{args.output}/columns")
    key_filters.write_filters(snapshot.realtime(), PLACE, "id", f"{args.output}/ids")
    return args.output


@TABLE
@option(
    "--index",
    "output folder of the index command, if the table keeps none",
    default=None,
)
@option("--column", "column to search", choices=statistics.INDEXED_COLUMNS)
@option("--low", "least value wanted")
@option("--high", "least value no longer wanted")
@OPTIONAL_OUTPUT
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a range query on the read-optimized view, using column statistics to skip files."""
    snapshot = open_existing_table(spark, args).snapshot()
    stats = (
        read_output(spark, f"{args.index}/columns")
        if args.index
        else read_saved_stats(snapshot)
    )
    matched_df = statistics.scan_base_range(
        snapshot, stats, args.column, args.low, args.high
    )
    return save_if_requested(to_view_rows(matched_df), args)


@option("--index", "output folder of the index command")
@option("--ids", "Parquet table with a column id")
@OPTIONAL_OUTPUT
def locate(spark: SparkSession, args: Namespace) -> DataFrame:
    """List candidate partitions for each id, using only the Bloom filters."""
    filters = read_output(spark, f"{args.index}/ids")
    lookup_ids = read_parquet_with_schema(spark, schema_of(id=STRING), args.ids)
    return save_if_requested(
        key_filters.probe_filters(filters, PLACE, lookup_ids, "id"), args
    )


COMMANDS = (index, search, locate)
