"""Publish JSON-lines files to a log, stopping each file at its first invalid line."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from rosterlake import storage
from rosterlake.functions.records import is_json_value
from rosterlake.sources.log import DEFAULT_TOPIC, Log
from rosterlake.sources.outputs import replace_table

logger = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    """The number of messages sent and the first invalid line of each file that stopped early."""

    messages_sent: int
    stopped_files: DataFrame


def publish_lines(
    lines: DataFrame, log: Log, report_folder: str | None = None
) -> PublishReport:
    """Publish each line as one message, in file and line order.

    A file stops before its first line that is not exactly one JSON value; other files continue.
    Lines are sent byte for byte, so the log preserves the source data. If ``report_folder`` is set,
    the stopped files and their invalid lines are written there before anything is published.
    """
    stopped_files = (
        lines.filter(~is_json_value(col("line_text")))
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("bad_line_no"),
            min_by("line_text", "line_no").alias("bad_line_text"),
        )
    )
    folder = report_folder or storage.allocate_scratch_folder(
        lines.sparkSession, "stopped-files"
    )
    stopped_files = replace_table(stopped_files, folder)
    publishable_df = (
        lines.join(stopped_files, "file_name", "left")
        .filter(col("bad_line_no").isNull() | (col("line_no") < col("bad_line_no")))
        .select(
            "file_name", "line_no", col("line_text").cast("binary").alias("msg_value")
        )
    )
    messages_sent = log.append(publishable_df, order=("file_name", "line_no"))
    logger.info(
        "sent %d messages to topic %s", messages_sent, log.topic or DEFAULT_TOPIC
    )
    if report_folder:
        logger.info(
            "the stopped files and their bad lines are listed in %s", report_folder
        )
    return PublishReport(messages_sent, stopped_files)
