"""SparkSession creation and configuration helpers."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for library jobs. ``spark-submit`` sets the master and resources."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_rows_per_task(
    spark: SparkSession, schema: StructType, default_bytes: int
) -> int:
    """Estimate rows per task from the advisory partition size and Spark's row size estimate.

    Falls back to ``default_bytes`` if the session does not set an advisory partition size.
    """
    advisory_size = spark.conf.get(ADVISORY_PARTITION_SIZE_CONF, str(default_bytes))
    task_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    row_bytes = spark._jsparkSession.parseDataType(schema.json()).defaultSize()
    return max(task_bytes // row_bytes, 1)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set the Spark config ``name`` to ``value``, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need to import the library."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
