"""Write and replace output folders of plain files that any reader can consume.

Each run writes to a hidden staging folder first, so a failed write leaves the previous output
intact. The staged files then replace it. Previous output from this process is deleted. Output from
other processes is archived in ``_replaced``, which readers skip because of the leading underscore.
Files not written by the library are left in place, so a mistyped path cannot cause data loss.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from rosterlake import storage
from rosterlake.sources.partitioned import rebalance_partitions

_OUTPUT_PREFIX = "output-"
_ARCHIVE_FOLDER = "_replaced"


def replace_output(
    df: DataFrame, folder: str, file_format: str = "parquet", **options
) -> str:
    """Replace the output in ``folder`` with ``df`` and return the path."""
    with _draft(df.sparkSession, folder, "part-*") as staging_path:
        df.write.format(file_format).options(**options).save(staging_path)
    return folder


def replace_parts(df: DataFrame, folder: str, parts: Collection[str] | None) -> None:
    """Replace only the given ``parts`` of a Parquet output, or all parts if ``None``.

    The alphanumeric ``part`` column assigns each row to a part. It is not stored in the files.
    """
    with _draft(df.sparkSession, folder, "part=*/part-*", parts) as staging_path:
        rebalance_partitions(df, ["part"]).write.partitionBy("part").parquet(
            staging_path
        )


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Replace the Parquet output in ``folder`` with ``df`` and read it back."""
    return (
        _create_output_reader(df.sparkSession)
        .schema(df.schema)
        .parquet(replace_output(df, folder))
    )


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet output in ``folder``, ignoring unrelated files."""
    return _create_output_reader(spark).parquet(folder)


def _create_output_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("pathGlobFilter", f"{_OUTPUT_PREFIX}*")


@contextmanager
def _draft(
    spark: SparkSession, folder: str, pattern: str, parts: Collection[str] | None = None
) -> Iterator[str]:
    """Yield a staging folder and, on success, publish its files that match ``pattern``."""
    folder = folder.rstrip("/")
    staging_path = storage.allocate_folder_path(folder, "_draft")
    try:
        yield staging_path
        for file_name in storage.find(spark, folder, f"{_OUTPUT_PREFIX}*part-*"):
            if parts is None or file_name.split("-")[1] in parts:
                _remove_or_archive(spark, folder, file_name)
        for path in storage.find(spark, staging_path, pattern):
            file_name = _OUTPUT_PREFIX + path.removeprefix("part=").replace("/", "-")
            storage.move_own(spark, staging_path, path, f"{folder}/{file_name}")
    finally:
        storage.remove_if_owned(spark, staging_path)


def _remove_or_archive(spark: SparkSession, folder: str, file_name: str) -> None:
    if not storage.remove_if_owned(spark, f"{folder}/{file_name}"):
        storage.make_folder(spark, f"{folder}/{_ARCHIVE_FOLDER}")
        storage.rename(
            spark, f"{folder}/{file_name}", f"{folder}/{_ARCHIVE_FOLDER}/{file_name}"
        )
