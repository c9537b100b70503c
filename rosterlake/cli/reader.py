"""Commands that read the users table."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from rosterlake.cli.options import (
    OUTPUT,
    OPTIONAL_OUTPUT,
    TABLE,
    open_existing_table,
    moment,
    option,
    save_if_requested,
)
from rosterlake.plans.pruning import get_file_scans, get_formatted_plan
from rosterlake.table import catalog, exports, metastore
from rosterlake.table.mirror import refresh_mirror
from rosterlake.table.snapshot import Snapshot

_STATEMENT = option("statement", "Spark SQL over users, users_ro and users_rt")
_AS_OF = option(
    "--as-of", "read the table as it was at this time", type=moment, default=None
)


def _load_snapshot(spark: SparkSession, args: Namespace) -> Snapshot:
    table = open_existing_table(spark, args)
    return table.snapshot(table.journal.as_of(args.as_of) if args.as_of else None)


@_STATEMENT
@TABLE
@_AS_OF
@OPTIONAL_OUTPUT
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement on the table's views."""
    catalog.register_table(_load_snapshot(spark, args))
    return catalog.run_sql(spark, args.statement, args.output)


@_STATEMENT
@TABLE
@_AS_OF
def explain(spark: SparkSession, args: Namespace) -> str:
    """Show a query's plan and how many of the table's files it reads."""
    catalog.register_table(_load_snapshot(spark, args))
    df = spark.sql(args.statement)
    scan_summaries = [
        f"reads {scan.files_read} of {scan.files_listed} files"
        for scan in get_file_scans(df)
    ]
    return "\n".join([get_formatted_plan(df), *scan_summaries])


@TABLE
@option("--database", "metastore database of the views", default="default")
def sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish users, users_ro and users_rt to the metastore so any Spark SQL client can query them."""
    metastore.publish_views(open_existing_table(spark, args), args.database)
    return spark.sql(f"SHOW TABLES IN {args.database}")


@TABLE
@option("--country", "in cleaned spelling")
@option("--state", "in cleaned spelling")
@option("--city", "in cleaned spelling")
@OUTPUT
@_AS_OF
def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a snapshot of one partition, overwriting any previous snapshot."""
    partition_values = args.country, args.state, args.city
    users = _load_snapshot(spark, args).under(*partition_values).realtime()
    return exports.export_partition(users, *partition_values, args.output)


@TABLE
@OUTPUT
@_AS_OF
def export(spark: SparkSession, args: Namespace) -> str:
    """Export all current users as JSON Lines that can be republished."""
    return exports.export_json_lines(
        _load_snapshot(spark, args).realtime(), args.output
    )


@TABLE
@OUTPUT
def mirror(spark: SparkSession, args: Namespace) -> str | None:
    """Refresh a plain Parquet mirror of the current users."""
    run_no = refresh_mirror(open_existing_table(spark, args), args.output)
    return run_no and f"run {run_no} written to {args.output}"


@TABLE
def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the table's commits, newest first."""
    commits = open_existing_table(spark, args).journal.history()
    return commits.drop("write", "quarantine").orderBy(desc("commit_no"))


@TABLE
@OPTIONAL_OUTPUT
def quarantined(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the input records quarantined by the table's commits."""
    return save_if_requested(open_existing_table(spark, args).quarantined(), args)


COMMANDS = (sql, explain, sync, snapshot, export, mirror, history, quarantined)
