"""Read, parse and write user records in JSON Lines format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    json_object_keys,
    monotonically_increasing_id,
    size,
    when,
)

from rosterlake import storage
from rosterlake.functions.records import (
    evaluate_once,
    is_blank,
    is_json_value,
    is_plain_record,
    record_to_json,
    with_record,
)
from rosterlake.schemas import USER_FIELDS
from rosterlake.sources.outputs import replace_output

LINE_KINDS = ("blank", "malformed", "not_object", "without_id", "good")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``(file_name, line_no, line_text)`` rows, numbered from 1.

    Large files are read in multiple splits. Lines are numbered within each split and offset by the
    line counts of the file's preceding splits, which avoids sorting or grouping the text by file.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    # Split boundaries can differ between scans, so materialize one scan for both sides of the join.
    lines = storage.materialize(lines, "lines")
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            "file_name",
            "split",
            (F.sum("lines").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    return lines.join(
        storage.materialize(split_offsets, "splits"), ["file_name", "split"]
    ).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def parse_lines(lines: DataFrame, fields: Sequence[str] = USER_FIELDS) -> DataFrame:
    """Add ``line_kind`` (one of :data:`LINE_KINDS`) and parse ``fields`` from JSON object lines."""
    text = col("line_text")
    is_json = col("_is_json")
    flagged_df = lines.withColumn("_is_json", evaluate_once(is_json_value(text)))
    line_kind = (
        when(col("id").isNotNull(), "good")
        .when(col("is_object"), "without_id")
        .when(is_json, "not_object")
        .when(is_blank(text), "blank")
        .otherwise("malformed")
    )
    parsed_df = with_record(flagged_df, when(is_json, text), fields)
    return parsed_df.withColumn("line_kind", line_kind).drop("_is_json", "is_object")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that do not parse to a record with an id, with the line kind as ``reason``."""
    candidates_df = parse_lines(
        lines.filter(~is_plain_record(col("line_text"))), ["id"]
    )
    reason = col("line_kind").alias("reason")
    return candidates_df.filter(col("line_kind") != "good").select(
        *lines.columns, reason
    )


def write_records(users: DataFrame, folder: str, records_per_file: int = 0) -> str:
    """Replace the output in ``folder`` with one JSON line per user and return the path.

    ``records_per_file`` limits the number of records in each file; 0 means one file per task.
    """
    lines = users.select(record_to_json())
    return replace_output(lines, folder, "text", maxRecordsPerFile=records_per_file)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the user fields of each line in ``folder``, plus its JSON key count (``name_count``)."""
    lines = spark.read.text(folder)
    key_count = size(json_object_keys("value")).alias("name_count")
    return with_record(lines, col("value")).select(*USER_FIELDS, key_count)
