"""Readers and declared schemas for the datasets used by the built-in queries."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from rosterlake import schemas, storage

DATASETS = {
    "user_lines": schemas.LINE_SCHEMA,
    "user_log": schemas.LOG_SCHEMA,
    "user_updates": schemas.UPDATE_SCHEMA,
    "user_versions": schemas.VERSION_SCHEMA,
    "table_commits": schemas.COMMIT_SCHEMA,
    "table_files": schemas.FILE_SCHEMA,
    "city_states": schemas.CITY_SCHEMA,
    "locale_words": schemas.WORD_SCHEMA,
}

# Maximum Parquet bytes per core in one micro-batch when a stream has a backlog.
_BATCH_BYTES_PER_CORE = 128 * 2**20
# By default Spark silently skips new files with a timestamp over a week older than the latest file.
_MAX_FILE_AGE = "365000d"


def read_parquet_with_schema(
    spark: SparkSession, schema: StructType, *paths: str
) -> DataFrame:
    """Read Parquet files with differing schemas into one DataFrame using ``schema``.

    Columns are matched by name. Missing columns are null and undeclared columns are ignored.
    """
    return spark.read.schema(schema).parquet(*paths)


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Iterable]
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows of strings and numbers, as a plan literal."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    parsed_rows = from_json(lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))


def stream_files(
    spark: SparkSession,
    schema: StructType,
    path: str,
    *,
    whole_backlog: bool = False,
    tolerate_loss: bool = False,
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files under a folder, regardless of age.

    Micro-batches are sized to the cluster; ``whole_backlog`` reads the backlog in a single batch.
    A file deleted before it is read fails the stream unless ``tolerate_loss`` is set.
    """
    options = {
        "recursiveFileLookup": True,
        "ignoreMissingFiles": tolerate_loss,
        "maxFileAge": _MAX_FILE_AGE,
    }
    if not whole_backlog:
        num_cores = spark.sparkContext.defaultParallelism
        options["maxBytesPerTrigger"] = _BATCH_BYTES_PER_CORE * num_cores
    return spark.readStream.schema(schema).options(**options).parquet(path)


def append_segment(df: DataFrame, folder: str) -> None:
    """Atomically append ``df`` to a streaming source folder as a new segment."""
    storage.create_table(df, storage.allocate_folder_path(folder, "segment"))


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a batch DataFrame."""
    return read_parquet_with_schema(spark, DATASETS[name], dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a streaming DataFrame."""
    return stream_files(spark, DATASETS[name], dataset_path(data_dir, name))
