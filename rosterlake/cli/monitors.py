"""Commands that run streaming monitors and read their results."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rosterlake.cli.options import (
    CHECKPOINT,
    LOG,
    OUTPUT,
    START,
    TOPIC,
    TRIGGER,
    option,
)
from rosterlake.schemas import VERSION_SCHEMA
from rosterlake.sources.datasets import stream_files
from rosterlake.sources.log import open_log
from rosterlake.streaming.arrivals import HourlyArrivals
from rosterlake.streaming.batches import Monitor
from rosterlake.streaming.city_counts import CityCounts
from rosterlake.streaming.hot_ids import HotIds
from rosterlake.streaming.progress import IngestProgress
from rosterlake.streaming.quarantine import MessageRouter
from rosterlake.streaming.resent import MessageDeduplicator

_LOG_MONITORS = {
    "quarantine": MessageRouter,
    "progress": IngestProgress,
    "resent": MessageDeduplicator,
    "arrivals": HourlyArrivals,
    "hot-ids": HotIds,
}
_MONITORS = {**_LOG_MONITORS, "cities": CityCounts}


@option("monitor", "what to keep track of", choices=_LOG_MONITORS)
@LOG
@TOPIC
@OUTPUT
@CHECKPOINT
@TRIGGER
@START
def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming monitor on a log."""
    messages = open_log(spark, args.log, args.topic).stream(args.checkpoint, args.start)
    return _run_monitor(_LOG_MONITORS[args.monitor](spark, args.output), messages, args)


@option("--versions", "folder to which Parquet files of committed rows are added")
@OUTPUT
@CHECKPOINT
@TRIGGER
def watch_cities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update user counts per city from a table's change feed."""
    versions = stream_files(spark, VERSION_SCHEMA, args.versions)
    return _run_monitor(CityCounts(spark, args.output), versions, args)


@option("monitor", "the kind of monitor", choices=_MONITORS)
@option("--folder", "the monitor's output folder")
def findings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a monitor's current results, even while it is running."""
    return _MONITORS[args.monitor](spark, args.folder).read()


def _run_monitor(monitor: Monitor, stream: DataFrame, args: Namespace) -> DataFrame:
    monitor.start(stream, args.checkpoint, args.trigger).awaitTermination()
    return monitor.read()


COMMANDS = (watch, watch_cities, findings)
