"""Commands that maintain the users table or write copies with a different data layout."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rosterlake import storage
from rosterlake.cli.options import (
    OUTPUT,
    OPTIONAL_OUTPUT,
    TABLE,
    open_existing_table,
    option,
    save_if_requested,
)
from rosterlake.maintenance import buckets, cleaning, clustering, sizing, statistics
from rosterlake.maintenance.erasure import erase_ids
from rosterlake.maintenance.repair import remove_moved_rows, repair_states
from rosterlake.schemas import CITY_SCHEMA, PLACE, USER_KEY
from rosterlake.sources.datasets import read_parquet_with_schema
from rosterlake.table.journal import Commit
from rosterlake.table.settings import DEFAULT_NUM_BUCKETS, MAX_FILE_BYTES, TableSettings
from rosterlake.table.users import to_view_rows, open_users_table


def _read_users(spark: SparkSession, args: Namespace) -> DataFrame:
    return to_view_rows(open_existing_table(spark, args).snapshot().realtime())


def _format_report(report: cleaning.CleanReport) -> str | None:
    lines = [f"removed {folder}" for folder in report.removed]
    lines += [f"obsolete {folder}" for folder in report.left]
    return "\n".join(lines) or None


@TABLE
@option("--buckets", "buckets per partition", type=int, default=None)
@option(
    "--rows-per-bucket",
    "double the buckets when they hold more",
    type=int,
    default=None,
)
@option("--max-file-bytes", "size limit of a file", type=int, default=None)
@option("--index", "keep column statistics of every file", action="store_true")
def configure(spark: SparkSession, args: Namespace) -> Commit | None:
    """Configure the settings for all future writes. A non-empty table is rewritten to match."""
    indexed_columns = statistics.INDEXED_COLUMNS if args.index else ()
    settings = TableSettings(
        args.buckets, args.rows_per_bucket, args.max_file_bytes, indexed_columns
    )
    return open_users_table(spark, args.table).configure(settings)


@TABLE
@option(
    "--under",
    "only this country, state and city, or the first of them",
    nargs="+",
    default=(),
)
def compact(spark: SparkSession, args: Namespace) -> Commit | None:
    """Compact pending changes into the base files."""
    table = open_existing_table(spark, args)
    return table.compact(
        table.snapshot().under(*args.under).commit.pending_partitions()
    )


@TABLE
@option(
    "--keep",
    "base versions to keep per partition",
    type=int,
    default=cleaning.KEEP_VERSIONS,
)
def clean(spark: SparkSession, args: Namespace) -> str | None:
    """Expire old versions and print the folders that are now safe to delete."""
    return _format_report(cleaning.clean(open_existing_table(spark, args), args.keep))


@TABLE
@option("--ids", "Parquet table with a column id")
def erase(spark: SparkSession, args: Namespace) -> str | None:
    """Rewrite the table without the given users, and print the folders that must still be deleted."""
    return _format_report(
        erase_ids(open_existing_table(spark, args), spark.read.parquet(args.ids))
    )


@TABLE
@option("--max-file-bytes", "size limit of a file", type=int, default=MAX_FILE_BYTES)
def resize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split oversized base files and merge small ones."""
    return sizing.resize_files(open_existing_table(spark, args), args.max_file_bytes)


@TABLE
@option("--cities", "Parquet table of city, state and country")
@OPTIONAL_OUTPUT
def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reassign users with an unknown state to the state from the city lookup table."""
    cities = read_parquet_with_schema(spark, CITY_SCHEMA, args.cities)
    return save_if_requested(
        repair_states(open_existing_table(spark, args), cities), args
    )


@TABLE
def remove_moved(spark: SparkSession, args: Namespace) -> Commit | None:
    """Delete stale rows from the previous partitions of users who moved."""
    return remove_moved_rows(open_existing_table(spark, args))


@TABLE
@OUTPUT
@option("--buckets", "buckets per partition", type=int, default=DEFAULT_NUM_BUCKETS)
def bucket(spark: SparkSession, args: Namespace) -> str:
    """Write a copy of the table, hash-bucketed by id."""
    return buckets.BucketedUsers.write(
        _read_users(spark, args), args.output, args.buckets
    ).folder


@TABLE
@OUTPUT
@option("--columns", "columns with few values", nargs="+", default=PLACE)
@option(
    "--files", "number of files; by default it follows the size", type=int, default=None
)
def zorder(spark: SparkSession, args: Namespace) -> str:
    """Write an unpartitioned, Z-ordered copy of the table."""
    clustering.write_z_ordered(
        _read_users(spark, args), args.columns, USER_KEY, args.output, args.files
    )
    return args.output


@TABLE
@OUTPUT
@option("--columns", "columns with many values", nargs="+")
@option("--slices", "number of slices", type=int, default=64)
def cluster(spark: SparkSession, args: Namespace) -> str:
    """Write a clustered copy in which each slice covers a narrow range of every clustering column."""
    with storage.materialized(_read_users(spark, args), "users") as users:
        clustering.write_clustered(
            users, args.columns, USER_KEY, args.output, args.slices
        )
    return args.output


COMMANDS = (
    configure,
    compact,
    clean,
    erase,
    resize,
    repair,
    remove_moved,
    bucket,
    zorder,
    cluster,
)
