"""Log health reports: offset gaps, late messages, message sizes and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    inline,
    length,
    lit,
    percentile_approx,
    reverse,
    struct,
    when,
)

from rosterlake.functions.dates import time_between, to_utc_date
from rosterlake.functions.records import json_shape, member_types, with_record
from rosterlake.operators.blocked import BlockedWindow
from rosterlake.schemas import USER_FIELDS

# Inclusive upper bound of each lateness band in milliseconds; anything above is "later".
LATENESS_BANDS = {
    "on_time": 0,
    "within_10s": 10_000,
    "within_10m": 600_000,
    "within_1h": 3_600_000,
}
SIZE_QUANTILES_PER_MILLE = (500, 900, 990, 999)

_PERCENTILE_ACCURACY = 10_000


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges, with the timestamps of the messages on either side."""
    offset_window = BlockedWindow.by_position(["log_partition"], "log_offset")
    positions = messages.select("log_partition", "log_offset", "log_time")
    with_previous = offset_window.apply(
        positions, before=offset_window.lag(struct("log_offset", "log_time"))
    )
    first_missing = col("before.log_offset") + 1
    last_missing = col("log_offset") - 1
    return with_previous.filter(first_missing <= last_missing).select(
        "log_partition",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("missing_count"),
        col("before.log_time").alias("time_before"),
        col("log_time").alias("time_after"),
    )


def lateness_bands(messages: DataFrame) -> DataFrame:
    """Count messages per log partition and lateness band.

    Lateness is measured against the maximum timestamp at earlier offsets in the same partition.
    """
    offset_window = BlockedWindow.by_position(["log_partition"], "log_offset")
    positions = messages.select("log_partition", "log_offset", "log_time")
    lag_ms = time_between("milliseconds", col("log_time"), col("newest_before"))
    bands = [
        when(col("lateness") <= limit, name) for name, limit in LATENESS_BANDS.items()
    ]
    return (
        offset_window.apply(
            positions, newest_before=offset_window.max_before(col("log_time"))
        )
        .withColumn("lateness", greatest(lag_ms, lit(0)))
        .groupBy("log_partition", coalesce(*bands, lit("later")).alias("band"))
        .agg(
            count("*").alias("message_count"),
            F.max("lateness").alias("max_lateness_ms"),
        )
    )


def size_percentiles(
    messages: DataFrame, per_milles: Sequence[int] = SIZE_QUANTILES_PER_MILLE
) -> DataFrame:
    """Return approximate size percentiles, in bytes, of non-null message values per UTC day."""
    quantiles = [per_mille / 1_000 for per_mille in per_milles]
    size = length("msg_value").cast("long")
    return (
        messages.filter(col("msg_value").isNotNull())
        .groupBy(to_utc_date(col("log_time")).alias("log_day"))
        .agg(
            percentile_approx(size, quantiles, _PERCENTILE_ACCURACY).alias(
                "size_bytes"
            ),
            count("*").alias("message_count"),
        )
        .withColumn("per_mille", lit(list(per_milles)))
        .select(
            "log_day", inline(arrays_zip("per_mille", "size_bytes")), "message_count"
        )
    )


def field_types(messages: DataFrame) -> DataFrame:
    """Return top-level JSON field names and types per UTC day, flagging names in the schema."""
    # Messages share a few JSON shapes, so parse once per shape instead of once per message.
    shape = json_shape(col("msg_value").cast("string")).alias("shape")
    shapes = (
        messages.groupBy(to_utc_date(col("log_time")).alias("log_day"), shape)
        .agg(count("*").alias("messages"), F.min("log_time").alias("first_seen"))
        .transform(with_record, col("shape"), ["id"])
        .filter(col("is_object"))
        .withColumn("members", reverse(member_types(col("shape"))))
    )
    names = col("members.field_name")
    deduplicated_members = F.filter(
        "members",
        lambda member, index: array_position(names, member["field_name"]) == index + 1,
    )
    return (
        shapes.select("log_day", inline(deduplicated_members), "messages", "first_seen")
        .withColumn("in_schema", col("field_name").isin(*USER_FIELDS))
        .groupBy("log_day", "field_name", "json_type", "in_schema")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )
