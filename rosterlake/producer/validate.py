"""Dry-run validation that reports the invalid and publishable lines in each file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from rosterlake.operators.blocked import BlockedWindow
from rosterlake.sources.lines import LINE_KINDS, parse_lines


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each file's line counts by kind, first invalid JSON line and publishable line count.

    Lines are parsed once, before the shuffle; only counts and line numbers are shuffled.
    """
    kind = col("line_kind")
    line_no = col("line_no")
    file_window = BlockedWindow.by_position(["file_name"], "line_no")
    totals = {
        f"{name}_count": file_window.total(count_if(kind == name), F.sum)
        for name in LINE_KINDS
    }
    first_bad_line = F.min(when(kind.isin("blank", "malformed"), line_no))
    totals["first_bad_line"] = file_window.total(first_bad_line, F.min)
    is_publishable = coalesce(line_no < col("first_bad_line"), lit(True))
    return (
        file_window.apply(lines, summarized=parse_lines(lines, ["id"]), **totals)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            *(F.max(name).alias(name) for name in totals),
            count_if(is_publishable).alias("publishable_count"),
        )
    )
