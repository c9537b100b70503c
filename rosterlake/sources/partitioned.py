"""Read and write partitioned Parquet so that string partition values round-trip exactly.

Spark reads ``''`` back as null and fails on values too long for a folder name, so a single record
could stall a stream. Values that are not path-safe are therefore replaced by a digest in the folder
name, and the raw value is stored in a data column. Partition values must not be null.
"""

import hashlib
import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    sha1,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, StructType

from rosterlake import storage
from rosterlake.schemas import INT, LONG, STRING, schema_of
from rosterlake.session import default_setting, get_shuffle_partitions
from rosterlake.sources.datasets import create_local_dataframe

TASK_COLUMN = "_task"
# Partitions up to this fraction of a task's capacity can be hash-assigned without overloading it.
SMALL_PARTITION_RATIO = 1 / 8

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PATH_SAFE_PATTERN = f"(?!{_HIVE_DEFAULT_PARTITION}$)[A-Za-z0-9_-]{{0,128}}"
_DIGEST_MARKER = "~"
_FILE_METADATA_SCHEMA = schema_of(file_path=STRING, file_bytes=LONG)

# Disable Hadoop's checksum sidecar files on ``file:`` paths; Parquet has its own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_MIN_SHUFFLE_PARTITIONS = 1_024
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def rebalance_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle ``rows`` so that a small partition is written by one task and a skewed one by many.

    A small partition whose hash collides with a skewed one is split along with it. A high initial
    partition count makes this rare, and adaptive execution then coalesces small shuffle partitions.
    Input that already has a ``TASK_COLUMN`` from :func:`repartition_by_size` is returned unchanged.
    """
    if not partition_by or TASK_COLUMN in rows.columns:
        return rows
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), _MIN_SHUFFLE_PARTITIONS
    )
    return rows.hint("rebalance", num_partitions, *partition_by)


def repartition_by_size(
    rows: DataFrame,
    partition: str,
    sizes: Mapping[str | int, int],
    key: Sequence[str],
    rows_per_task: int,
) -> DataFrame:
    """Assign partitions to tasks by size, colocating a partition's rows that share a ``key``.

    Grouping the result by key and ``TASK_COLUMN`` needs no further shuffle. ``sizes`` maps each
    value of the ``partition`` column to its row count. Partitions over ``rows_per_task`` are split
    by key. Small partitions are assigned by hash and omitted from the broadcast assignment table.
    """
    spark = rows.sparkSession
    large_sizes = {
        value: size
        for value, size in sizes.items()
        if size > rows_per_task * SMALL_PARTITION_RATIO
    }
    small_row_count = sum(sizes.values()) - sum(large_sizes.values())
    # Hashing distributes rows unevenly, so target half capacity on average for these tasks.
    num_hashed_tasks = max(
        math.ceil(2 * small_row_count / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )
    assignments, num_planned_tasks = _plan_tasks(large_sizes, rows_per_task)
    schema = StructType(
        [rows.schema[partition], *schema_of(_first_task=INT, _tasks=INT)]
    )
    joined_df = rows.join(
        broadcast(create_local_dataframe(spark, schema, assignments)), partition, "left"
    )
    task_id = coalesce(
        col("_first_task") + pmod(F.hash(*key), "_tasks"),
        num_planned_tasks + pmod(F.hash(partition), lit(num_hashed_tasks)),
    )
    assigned_df = joined_df.select(*rows.columns, task_id.alias(TASK_COLUMN))
    return assigned_df.repartitionById(
        num_planned_tasks + num_hashed_tasks, col(TASK_COLUMN)
    )


def write_partitions(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``rows`` as Parquet without repartitioning. ``folder`` must not exist yet."""
    encoded_columns = {}
    for name in _get_string_partition_columns(rows.schema, partition_by):
        encoded_columns[name] = _encode_partition_value(name)
        encoded_columns[_raw_value_column_name(name)] = when(
            ~_is_path_safe(name), col(name)
        )
    sorted_df = rows.withColumns(encoded_columns).sortWithinPartitions(
        *partition_by, *sort_by
    )
    writer = sorted_df.write.options(**_NO_CHECKSUM_OPTIONS, **(options or {}))
    # Opening files dominates the cost of small writes, so they should still use every core.
    with default_setting(
        rows.sparkSession, _MIN_PARTITION_SIZE_CONF, "1k" if partition_by else "1m"
    ):
        writer.partitionBy(*partition_by).parquet(folder)


def list_partitions(
    spark: SparkSession, folder: str, partition_by: Sequence[str]
) -> list[str]:
    """List partition folders relative to ``folder``, or return ``['']`` if it is unpartitioned."""
    pattern = "/".join(f"{name}=*" for name in partition_by)
    return storage.find(spark, folder, pattern) if partition_by else [""]


def read_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str],
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read the given folders or files (all by default), adding ``file_path`` and ``file_bytes``.

    Partition pruning works as it does for any partitioned table. To preserve it, the rare
    digest-named folders are read in a separate scan.
    """
    if partitions is None:
        partitions = list_partitions(spark, folder, partition_by)
    if not partitions:
        return spark.createDataFrame(
            [], StructType([*schema, *_FILE_METADATA_SCHEMA])
        ).limit(0)
    path_groups: dict[bool, list[str]] = {}
    for partition in partitions:
        path_groups.setdefault(has_digest(partition), []).append(
            f"{folder}/{partition}"
        )
    reader = spark.read.schema(get_storage_schema(schema, partition_by)).option(
        "basePath", folder
    )
    # Limit listing parallelism; by default Spark launches one task per folder.
    with default_setting(
        spark, _LISTING_PARALLELISM_CONF, str(spark.sparkContext.defaultParallelism)
    ):
        scans = [
            reader.parquet(*paths).selectExpr(
                *build_decode_expressions(schema, partition_by, uses_digests),
                "_metadata.file_path",
                "_metadata.file_size AS file_bytes",
            )
            for uses_digests, paths in path_groups.items()
        ]
    return reduce(DataFrame.union, scans)


def partition_folder_from_file(levels: int) -> Column:
    """Extract ``partition_folder`` as the last ``levels`` folders of a row's ``file_path``."""
    relative_path = substring_index("file_path", "/", -(levels + 1))
    return substring_index(relative_path, "/", levels).alias("partition_folder")


def partition_folder_from_row(partition_by: Sequence[str]) -> Column:
    """Return the folder that :func:`write_partitions` uses for a row's string partition values."""
    levels = []
    for name in partition_by:
        value = when(col(name) == "", _HIVE_DEFAULT_PARTITION).otherwise(
            _encode_partition_value(name)
        )
        levels.append(concat(lit(f"{name}="), value))
    return concat_ws("/", *levels)


def partition_folder(values: Mapping[str, str]) -> str:
    """Return the folder that :func:`write_partitions` uses for leading string partition values."""

    def encode_value(value: str) -> str:
        if re.fullmatch(_PATH_SAFE_PATTERN, value):
            return value or _HIVE_DEFAULT_PARTITION
        return _DIGEST_MARKER + hashlib.sha1(value.encode()).hexdigest()

    return "/".join(f"{name}={encode_value(value)}" for name, value in values.items())


def partition_folder_sql(partition_by: Sequence[str]) -> str:
    """Build a SQL expression for a row's folder from its still-encoded partition columns."""
    levels = (
        f"'{name}=' || coalesce(`{name}`, '{_HIVE_DEFAULT_PARTITION}')"
        for name in partition_by
    )
    return f"concat_ws('/', {', '.join(levels)})"


def has_digest(partition: str) -> bool:
    """Return whether any level of a partition folder is digest-encoded."""
    return f"={_DIGEST_MARKER}" in partition


def has_digest_sql(partition_by: Sequence[str]) -> str:
    """Build the SQL equivalent of :func:`has_digest`, applied to :func:`partition_folder_sql`."""
    return f"contains({partition_folder_sql(partition_by)}, '={_DIGEST_MARKER}')"


def get_storage_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """Return ``schema`` plus the raw value columns for partition values that are not path-safe."""
    string_columns = _get_string_partition_columns(schema, partition_by)
    return StructType(
        [
            *schema,
            *(
                StructField(_raw_value_column_name(name), STRING)
                for name in string_columns
            ),
        ]
    )


def build_decode_expressions(
    schema: StructType, partition_by: Sequence[str], uses_digests: bool
) -> list[str]:
    """Build select expressions that restore ``schema`` from plain or digest-named folders."""
    expressions = {name: f"`{name}`" for name in schema.names}
    for name in _get_string_partition_columns(schema, partition_by):
        source_columns = (
            f"`{_raw_value_column_name(name)}`, `{name}`"
            if uses_digests
            else f"`{name}`"
        )
        expressions[name] = f"coalesce({source_columns}, '') AS `{name}`"
    return list(expressions.values())


def _plan_tasks(
    sizes: Mapping[str | int, int], rows_per_task: int
) -> tuple[list[tuple], int]:
    """Bin-pack partitions; return ``(value, first task, task count)`` tuples and the task total."""
    assignments = []
    total_tasks = 0
    remaining_capacity = 0
    for value, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        num_tasks = math.ceil(size / rows_per_task)
        if size > remaining_capacity:
            total_tasks = total_tasks + num_tasks
            remaining_capacity = rows_per_task
        assignments.append((value, total_tasks - num_tasks, num_tasks))
        remaining_capacity -= size
    return assignments, total_tasks


def _is_path_safe(name: str) -> Column:
    return col(name).rlike(rf"\A{_PATH_SAFE_PATTERN}\z")


def _encode_partition_value(name: str) -> Column:
    digest = concat(lit(_DIGEST_MARKER), sha1(name))
    return when(_is_path_safe(name), col(name)).otherwise(digest)


def _raw_value_column_name(name: str) -> str:
    return f"_spelled_{name}"


def _get_string_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> list[str]:
    return [name for name in partition_by if schema[name].dataType == STRING]
