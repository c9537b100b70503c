"""Schema, keys and merge rules of a keyed table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, max_by, row_number, struct
from pyspark.sql.types import BooleanType, StructType

from rosterlake.operators.latest import newest_first
from rosterlake.schemas import LONG, schema_of
from rosterlake.sources.partitioned import TASK_COLUMN

# Metadata stored with every row: the commit that wrote it, the number of input rows with its key
# in that commit, and whether it is a tombstone.
_METADATA_SCHEMA = schema_of(commit_no=LONG, input_rows=LONG, is_deleted=BooleanType())
# Parquet chooses among this many sizes, from 1 MiB down to 1 KiB, so small files stay small.
_BLOOM_FILTER_SIZES = 11


@dataclass(frozen=True)
class TableLayout:
    """The schema, key and merge rule of a table. A record key is unique within its partition.

    Merging keeps the entire row with the greatest ``order_by`` values; ties go to the later commit.
    Aggregate tables set ``combine`` instead: an associative aggregate, such as ``sum`` or
    ``min``, for each non-key column. Point lookups on a ``lookup_columns`` column skip base files
    that do not contain the value.
    """

    schema: StructType
    record_key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    combine: Mapping[str, Callable[[str], Column]] | None = None
    lookup_columns: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row across partitions, most selective first."""
        return (*self.record_key, *self.partition_by)

    @property
    def stored_schema(self) -> StructType:
        """The declared columns, then ``commit_no``, ``input_rows`` and ``is_deleted``."""
        return StructType([*self.schema, *_METADATA_SCHEMA])

    @property
    def base_file_options(self) -> dict[str, str]:
        """Parquet options for base files: an adaptive Bloom filter on each lookup column."""
        options = {"parquet.bloom.filter.adaptive.enabled": "true"}
        for name in self.lookup_columns:
            options[f"parquet.bloom.filter.enabled#{name}"] = "true"
            options[f"parquet.bloom.filter.candidates.number#{name}"] = str(
                _BLOOM_FILTER_SIZES
            )
        return options

    def precombine(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Reduce a commit's input to one row per key, summing ``input_rows``.

        Map-side aggregation limits a hot key to one shuffled row per task. Input that is already
        partitioned by ``TASK_COLUMN`` is aggregated without a shuffle.
        """
        key_columns = [*self.key, *_get_task_columns(df)]
        grouped = with_input_defaults(df).groupBy(*key_columns)
        input_rows = F.sum("input_rows").alias("input_rows")
        if self.combine:
            return grouped.agg(
                *self._combined(), input_rows, lit(False).alias("is_deleted")
            )
        value_columns = [name for name in self.schema.names if name not in self.key]
        latest_row = max_by(
            struct(*value_columns, "is_deleted"), struct(*order_by, "is_deleted")
        )
        combined_df = grouped.agg(latest_row.alias("winner"), input_rows)
        return combined_df.select(*key_columns, "winner.*", "input_rows")

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge stored rows from multiple commits into one row per key, keeping tombstones.

        ``first_commit_no`` is the earliest commit among the merged rows. A key has at most one row
        per write, so there is no key skew. Existing partitioning by ``TASK_COLUMN`` is preserved.
        """
        key_columns = [*self.key, *_get_task_columns(df)]
        first_commit = F.min("commit_no")
        if self.combine:
            metadata_aggs = [
                max_by(name, "commit_no").alias(name) for name in _METADATA_SCHEMA.names
            ]
            metadata_aggs.append(first_commit.alias("first_commit_no"))
            merged_df = df.groupBy(*key_columns).agg(*self._combined(), *metadata_aggs)
        else:
            window = newest_first(key_columns, [*self.order_by, "commit_no"])
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            windowed_df = df.withColumn(
                "first_commit_no", first_commit.over(full_window)
            )
            merged_df = windowed_df.withColumn(
                "_rank", row_number().over(window)
            ).filter("_rank = 1")
        return merged_df.select(
            *self.stored_schema.names, "first_commit_no", *_get_task_columns(df)
        )

    def left_behind(self, df: DataFrame) -> DataFrame:
        """Return stale rows whose record key has its latest row in another partition.

        ``df`` must already be merged, so that a record key has only a row or two per partition.
        """
        partition = struct(*self.partition_by)
        window = newest_first(self.record_key, [*self.order_by, "commit_no"])
        windowed_df = df.withColumn("_home", first(partition).over(window))
        return windowed_df.filter(partition != col("_home")).drop("_home")

    def _combined(self) -> list[Column]:
        return [aggregate(name).alias(name) for name, aggregate in self.combine.items()]


def with_input_defaults(df: DataFrame) -> DataFrame:
    """Add the ``input_rows`` (1) and ``is_deleted`` (false) columns if they are missing."""
    defaults = {"input_rows": lit(1), "is_deleted": lit(False)}
    missing_columns = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_columns)


def _get_task_columns(df: DataFrame) -> list[str]:
    return [TASK_COLUMN] if TASK_COLUMN in df.columns else []
