"""Decode log messages into user records and classify rejected messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, when

from rosterlake.functions.places import with_clean_places
from rosterlake.functions.records import evaluate_once, is_plain_record, with_record
from rosterlake.schemas import LOG_SCHEMA, USER_FIELDS


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Add ``is_object`` and the raw user fields to every message, including invalid ones."""
    return with_record(messages, col("msg_value").cast("string"), fields)


def rejection_reason() -> Column:
    """Return the rejection reason for a decoded message, or null if it has a record key."""
    value = col("msg_value")
    return (
        when(col("id").isNotNull(), lit(None).cast("string"))
        .when(value.isNull(), "null_value")
        .when(length(value) == 0, "empty")
        .when(col("is_object"), "no_id")
        .otherwise("not_object")
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add :func:`rejection_reason` as ``reason``, parsing only potentially invalid messages."""
    text = col("msg_value").cast("string")
    needs_parsing = col("_is_doubtful")
    flagged_df = messages.withColumn(
        "_is_doubtful", evaluate_once(~is_plain_record(text))
    )
    decoded_df = with_record(flagged_df, when(needs_parsing, text), ["id"])
    reason = when(needs_parsing, rejection_reason())
    return decoded_df.select(*messages.columns, reason.alias("reason"))


def prepare_valid_records(records: DataFrame) -> DataFrame:
    """Drop raw records with a null id and normalize the location columns."""
    return with_clean_places(records.filter(col("id").isNotNull()))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the original log messages that yield no id, with their rejection ``reason``."""
    classified_df = with_rejection_reason(messages.select(*LOG_SCHEMA.names))
    return classified_df.filter(col("reason").isNotNull())
