"""Read-only commands that report on a live log or table."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.cli.options import (
    JSONL_INPUT,
    LOG,
    OPTIONAL_OUTPUT,
    TABLE,
    TOPIC,
    UPDATES,
    open_existing_table,
    option,
    save_if_requested,
)
from rosterlake.reports import (
    accounts,
    audits,
    incoming,
    log_health,
    place_model,
    population,
)
from rosterlake.schemas import UPDATE_SCHEMA
from rosterlake.sources.datasets import read_parquet_with_schema
from rosterlake.sources.lines import read_lines
from rosterlake.sources.log import open_log
from rosterlake.table.users import to_version_rows

_LOG_REPORTS = {
    "gaps": log_health.offset_gaps,
    "lateness": log_health.lateness_bands,
    "sizes": log_health.size_percentiles,
    "fields": log_health.field_types,
}
_TABLE_REPORTS = {
    "skew": population.partition_skew,
    "ages": lambda users: population.compute_age_distribution(users, date.today()),
    "duplicates": accounts.link_accounts,
    "places": lambda users: place_model.predict_places(users).rows,
}
_UPDATE_REPORTS = {
    "quality": incoming.field_quality,
    "collisions": incoming.colliding_spellings,
}
_PREVIEWS = {
    "keys": incoming.preview_upsert,
    "partitions": incoming.partitions_touched,
}


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_log(spark, args.log, args.topic).read()


def _read_user_versions(spark: SparkSession, args: Namespace) -> DataFrame:
    return to_version_rows(open_existing_table(spark, args).snapshot().realtime())


@option("report", "what to report", choices=_LOG_REPORTS)
@LOG
@TOPIC
@OPTIONAL_OUTPUT
def report_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a log's offset gaps, late messages, message sizes or JSON field types."""
    return save_if_requested(
        _LOG_REPORTS[args.report](_read_messages(spark, args)), args
    )


@option("report", "what to report", choices=_TABLE_REPORTS)
@TABLE
@OPTIONAL_OUTPUT
def report_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report partition skew, age distribution, duplicate accounts or predictions for unknown locations."""
    return save_if_requested(
        _TABLE_REPORTS[args.report](_read_user_versions(spark, args)), args
    )


@option("report", "what to report", choices=_UPDATE_REPORTS)
@UPDATES
@OPTIONAL_OUTPUT
def report_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report field-level data quality or location name collisions in a batch of decoded records."""
    updates = read_parquet_with_schema(spark, UPDATE_SCHEMA, args.updates)
    return save_if_requested(_UPDATE_REPORTS[args.report](updates), args)


@option("level", "one row for each of these", choices=_PREVIEWS)
@UPDATES
@TABLE
@OPTIONAL_OUTPUT
def preview_upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview an upsert of a batch of decoded records without applying it."""
    updates = read_parquet_with_schema(spark, UPDATE_SCHEMA, args.updates)
    return save_if_requested(
        _PREVIEWS[args.level](updates, _read_user_versions(spark, args)), args
    )


@JSONL_INPUT
@LOG
@TOPIC
@OPTIONAL_OUTPUT
def audit_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile files against the log, counting intact, altered and missing records per file."""
    lines = read_lines(spark, args.input)
    return save_if_requested(
        audits.reconcile_files(lines, _read_messages(spark, args)), args
    )


@LOG
@TOPIC
@TABLE
@OPTIONAL_OUTPUT
def audit_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """List log records that are missing or stale in the table."""
    return save_if_requested(
        audits.find_missing_or_stale_records(
            _read_messages(spark, args), _read_user_versions(spark, args)
        ),
        args,
    )


COMMANDS = (
    report_log,
    report_table,
    report_updates,
    preview_upsert,
    audit_publish,
    audit_ingest,
)
