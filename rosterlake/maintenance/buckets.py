"""A hash-bucketed copy of the users table that supports bucket pruning for lookups by id."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from rosterlake.schemas import INT, PLACE
from rosterlake.sources.partitioned import (
    rebalance_partitions,
    read_partitions,
    write_partitions,
)
from rosterlake.table.settings import DEFAULT_NUM_BUCKETS, compute_bucket

_FOLDER_LEVELS = (*PLACE, "bucket_no")


@dataclass(frozen=True)
class BucketedUsers:
    """A users dataset with one subfolder per partition and bucket, and files sorted by id."""

    spark: SparkSession
    folder: str
    schema: StructType
    buckets: int = DEFAULT_NUM_BUCKETS

    @classmethod
    def write(
        cls, users: DataFrame, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
    ) -> "BucketedUsers":
        """Write ``users`` to a new folder, splitting skewed buckets across tasks and files."""
        bucketed = users.withColumn("bucket_no", compute_bucket(col("id"), buckets))
        rebalanced = rebalance_partitions(bucketed, _FOLDER_LEVELS)
        write_partitions(rebalanced, folder, _FOLDER_LEVELS, sort_by=["id"])
        return cls(users.sparkSession, folder, users.schema, buckets)

    def read(self) -> DataFrame:
        """Read all rows, including ``bucket_no``, ``file_path`` and ``file_bytes``."""
        schema = StructType([*self.schema, StructField("bucket_no", INT)])
        return read_partitions(self.spark, self.folder, schema, _FOLDER_LEVELS)

    def find(self, user_id: str) -> DataFrame:
        """Return the rows for ``user_id``, scanning only the files in its bucket."""
        in_bucket = col("bucket_no") == compute_bucket(lit(user_id), self.buckets)
        return self.read().filter(in_bucket & (col("id") == user_id))
