"""Table settings that are persisted in commits and apply to all subsequent writes."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

BUCKET_COLUMN = "bucket_no"
DEFAULT_NUM_BUCKETS = 8
MAX_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class TableSettings:
    """File layout and indexing options for a table. Each setting is off by default.

    Each partition is hashed into ``buckets`` folders on the record key's first column. Maintenance
    doubles the bucket count whenever the average bucket exceeds ``rows_per_bucket``. Files are
    capped at ``max_file_bytes``, and per-file statistics are kept for ``indexed_columns``.
    """

    buckets: int | None = None
    rows_per_bucket: int | None = None
    max_file_bytes: int | None = None
    indexed_columns: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "indexed_columns", tuple(self.indexed_columns))
        numeric_settings = self.buckets, self.rows_per_bucket, self.max_file_bytes
        if any(value is not None and value < 1 for value in numeric_settings):
            raise ValueError(
                "buckets, their rows and the file size limit must be positive"
            )
        if self.rows_per_bucket and not self.buckets:
            raise ValueError("rows_per_bucket needs buckets")


# For state that is looked up by key: a lookup reads a bounded number of rows for each key.
DYNAMIC_BUCKET_SETTINGS = TableSettings(buckets=1, rows_per_bucket=500_000)


def compute_bucket(
    record_key: Column, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> Column:
    """Return the hash bucket of a record key, which is stable across partitions and runs."""
    return pmod(xxhash64(record_key), lit(num_buckets)).cast("int")
