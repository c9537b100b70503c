"""Queries that generate, validate, publish, load, export and audit JSON Lines files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rosterlake.producer.generate import generate_files
from rosterlake.producer.publish import publish_lines
from rosterlake.producer.validate import validate_lines
from rosterlake.queries import relations as sql
from rosterlake.reports.audits import reconcile_files
from rosterlake.schemas import PLACE, USER_FIELDS
from rosterlake.sources.datasets import read_dataset
from rosterlake.sources.lines import read_records
from rosterlake.sources.log import FolderLog
from rosterlake.sources.messages import decode_messages
from rosterlake.storage import allocate_scratch_folder
from rosterlake.streaming.ingest import ingest_available_now
from rosterlake.table.catalog import register_table
from rosterlake.table.exports import export_json_lines
from rosterlake.table.loads import bulk_load_lines
from rosterlake.table.users import open_users_table
from rosterlake.table.versions import get_current_rows

GENERATOR_SEED = 42
GENERATION_DATE = date(2025, 3, 15)


def generate_user_files(
    spark: SparkSession,
    data_dir: str,
    seed: int = GENERATOR_SEED,
    today: date = GENERATION_DATE,
) -> DataFrame:
    """Generate one synthetic user per input line, write them as JSON Lines and read them back.

    This produces a test dataset the same size as the real input. Countries are sampled uniformly,
    as are cities within a country. Names, streets and email domains come from the country's word
    list, and all users are 20 to 30 years old as of ``today``.
    """
    output_dir = generate_files(
        count=read_dataset(spark, data_dir, "user_lines").count(),
        seed=seed,
        folder=allocate_scratch_folder(spark, "generated"),
        cities=read_dataset(spark, data_dir, "city_states"),
        words=read_dataset(spark, data_dir, "locale_words"),
        today=today,
    )
    return read_records(spark, output_dir).select(*USER_FIELDS)


def validate_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's invalid lines by error type and report where publishing would stop.

    Run this before publishing, which stops at a file's first blank or malformed line. Returns one
    row per file. Arrays, scalars and records without an id are counted but do not stop publishing.
    """
    return validate_lines(read_dataset(spark, data_dir, "user_lines"))


LINE_KINDS_SQL = f"""
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (trim(line_text, {sql.JSON_WHITESPACE}) = '') AS blank_count,
           count(*) FILTER (NOT is_json) - blank_count AS malformed_count,
           count(*) FILTER (is_json AND record IS NULL) AS not_object_count,
           count(record) - count(id) AS without_id_count, count(id) AS good_count,
           min(stop) AS first_bad_line,
           count(*) FILTER (stop IS NULL OR line_no < stop) AS publishable_count
    FROM {sql.LINES} GROUP BY file_name
"""


def publish_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each file up to its first invalid line and decode the resulting log messages.

    A valid line contains exactly one JSON value. Returns the raw user fields of each message,
    which are all null if it is not a JSON object. Lines are not deduplicated.
    """
    work_dir = allocate_scratch_folder(spark, "publish")
    log = FolderLog(spark, f"{work_dir}/log")
    publish_lines(
        read_dataset(spark, data_dir, "user_lines"), log, f"{work_dir}/stopped-files"
    )
    return decode_messages(log.read()).select(*USER_FIELDS)


PUBLISHED_RECORDS_SQL = f"SELECT {sql.FIELDS} FROM {sql.PUBLISHED_LINES}"


def files_to_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish files, stream the log to a table and query it in SQL.

    Returns the user fields of the real-time view. Records are deduplicated by id and location,
    keeping the last by file name and line number. Messages without an id are quarantined.
    """
    work_dir = allocate_scratch_folder(spark, "flow")
    log = FolderLog(spark, f"{work_dir}/log")
    table = open_users_table(spark, f"{work_dir}/users")
    checkpoint = f"{work_dir}/checkpoint"
    publish_lines(read_dataset(spark, data_dir, "user_lines"), log)
    ingest_available_now(log.stream(checkpoint), table, checkpoint)
    register_table(table.snapshot())
    return spark.sql(f"SELECT {', '.join(USER_FIELDS)} FROM users_rt")


PUBLISHED_USERS_SQL = f"""
    WITH records AS {sql.with_cleaned_places(f"{sql.PUBLISHED_LINES} WHERE id IS NOT NULL")}
    SELECT {sql.FIELDS} FROM {sql.latest_per_key("records", sql.KEY, "file_name, line_no")}
"""


def bulk_load_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load all valid lines into a new table and return counts per partition.

    An initial load can bypass the log. Invalid lines are quarantined with their file name and line
    number and do not stop the load. ``accepted_lines`` includes duplicate keys, whereas
    ``row_count`` and ``with_email`` count the rows stored after deduplication.
    """
    table = open_users_table(spark, allocate_scratch_folder(spark, "users"))
    bulk_load_lines(table, read_dataset(spark, data_dir, "user_lines"))
    loaded_df = table.snapshot().read_optimized()
    return loaded_df.groupBy(*PLACE).agg(
        F.sum("input_rows").alias("accepted_lines"),
        count("*").alias("row_count"),
        count("email").alias("with_email"),
    )


LOADED_PARTITIONS_SQL = f"""
    WITH accepted AS {sql.with_cleaned_places(f"{sql.LINES} WHERE id IS NOT NULL")},
    counted AS (SELECT *, count(*) OVER (PARTITION BY {sql.PLACE_LIST}) AS accepted_lines
                FROM accepted)
    SELECT {sql.PLACE_LIST}, accepted_lines, count(*) AS row_count, count(email) AS with_email
    FROM {sql.latest_per_key("counted", sql.KEY, "file_name, line_no")} GROUP BY ALL
"""


def export_users_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current users as publishable JSON Lines and read them back.

    Each line contains all eleven fields, including explicit nulls, as ``name_count`` confirms.
    Line feeds in addresses are replaced with commas; all other values round-trip unchanged.
    """
    users_df = get_current_rows(read_dataset(spark, data_dir, "user_versions"))
    return read_records(
        spark, export_json_lines(users_df, allocate_scratch_folder(spark, "export"))
    )


EXPORTED_USERS_SQL = f"""
    SELECT * REPLACE (replace(address, chr(10), ', ') AS address), 11 AS name_count
    FROM (SELECT {sql.FIELDS} FROM {sql.CURRENT})
"""


def reconcile_files_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the producer by counting delivered, differing and missing records per file.

    Only lines with an id count as records. A record is delivered if a log message matches all
    eleven fields, differing if its id is in the log with no exact match, and missing otherwise.
    """
    lines_df = read_dataset(spark, data_dir, "user_lines")
    return reconcile_files(lines_df, read_dataset(spark, data_dir, "user_log"))


FILE_DELIVERIES_SQL = f"""
    WITH logged AS (SELECT id, to_json([{sql.FIELDS}]) AS fields FROM {sql.MESSAGES}
                    WHERE id IS NOT NULL),
    checked AS (SELECT file_name, id, id IN (SELECT id FROM logged) AS has_id,
                       to_json([{sql.FIELDS}]) IN (SELECT fields FROM logged) AS has_record
                FROM {sql.LINES})
    SELECT file_name, count(id) AS record_count, count(id) FILTER (has_record) AS delivered_count,
           count(id) FILTER (has_id AND NOT has_record) AS differing_count,
           count(id) FILTER (NOT has_id) AS missing_count
    FROM checked GROUP BY file_name
"""
