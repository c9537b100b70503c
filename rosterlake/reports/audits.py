"""End-to-end reconciliation of source files against the log, and the log against the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, unhex, when

from rosterlake import storage
from rosterlake.functions.records import record_to_json
from rosterlake.operators.latest import latest
from rosterlake.schemas import DETAIL_FIELDS, MERGE_KEY, MESSAGE_ORDER, USER_KEY
from rosterlake.sources.lines import parse_lines
from rosterlake.sources.messages import decode_messages, prepare_valid_records
from rosterlake.table.versions import get_current_rows


def reconcile_files(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each file's records that match the log exactly, match only by id, or are missing."""
    # Compare records by the SHA-256 of their decoded fields to avoid shuffling the full text.
    digest = unhex(sha2(record_to_json(), 256)).alias("digest")
    logged_records = (
        decode_messages(messages).filter(col("id").isNotNull()).select("id", digest)
    )
    logged_records = storage.materialize(logged_records.distinct(), "logged-records")
    logged_ids = (
        logged_records.select("id").distinct().withColumn("id_is_logged", lit(True))
    )
    # Aggregate before each join so that a hot record or id contributes only one row per file.
    counts_by_id = (
        parse_lines(lines)
        .groupBy("file_name", "id", digest)
        .agg(count("id").alias("records"))
        .join(
            logged_records.withColumn("is_logged", lit(True)), ["id", "digest"], "left"
        )
        .groupBy("file_name", "id")
        .agg(
            F.sum("records").alias("records"),
            F.sum(when(col("is_logged"), col("records")).otherwise(0)).alias(
                "delivered"
            ),
        )
        .join(logged_ids, "id", "left")
    )
    undelivered = col("records") - col("delivered")
    id_is_logged = col("id_is_logged")
    return counts_by_id.groupBy("file_name").agg(
        F.sum("records").alias("record_count"),
        F.sum("delivered").alias("delivered_count"),
        F.sum(when(id_is_logged, undelivered).otherwise(0)).alias("differing_count"),
        F.sum(when(id_is_logged, 0).otherwise(undelivered)).alias("missing_count"),
    )


def find_missing_or_stale_records(
    messages: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the latest message for each key that is missing or stale in the table.

    A stored row is stale if it is older than the message and its content differs.
    """
    details = struct(*DETAIL_FIELDS)
    current_rows = get_current_rows(versions).select(
        *USER_KEY, "version_id", "ingestion_time", details.alias("stored")
    )
    is_stale = (col("ingestion_time") < col("log_time")) & (details != col("stored"))
    problem = when(col("stored").isNull(), "missing").when(is_stale, "outdated")
    return (
        latest(
            prepare_valid_records(decode_messages(messages)), MERGE_KEY, MESSAGE_ORDER
        )
        .join(current_rows, list(MERGE_KEY), "left")
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .select(
            *USER_KEY,
            "problem",
            "log_partition",
            "log_offset",
            "log_time",
            "version_id"
        )
    )
