"""Shared file system utilities for small metadata files, scratch tables and safe deletion.

Paths use Hadoop's ``FileSystem``, so any storage that Spark can read is supported. A process can
delete only paths it owns: folders from :func:`allocate_folder_path` and what it moved out of them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_own_paths: set[str] = set()
_scratch_roots: dict[str | None, str] = {}


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically in other sessions."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents unless ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM; fetching them one by one takes longer than the listing itself.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``; raise ``FileExistsError`` if ``target`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file without overwriting an existing one."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def allocate_folder_path(parent: str, prefix: str) -> str:
    """Return a unique folder path under ``parent`` and register it as owned by this process."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
    _own_paths.add(folder)
    return folder


def move_own(spark: SparkSession, folder: str, inner: str, target: str) -> None:
    """Move subpath ``inner`` of an owned folder to ``target``, retaining ownership of it."""
    if folder not in _own_paths:
        raise ValueError(f"this process did not make {folder}")
    rename(spark, f"{folder}/{inner}", target)
    _own_paths.add(target.rstrip("/"))


def remove_if_owned(spark: SparkSession, folder: str, inner: str = "") -> bool:
    """Delete an owned folder or its subpath ``inner``. Return ``False`` for any other path."""
    if folder not in _own_paths or ".." in inner.split("/"):
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{inner}")
    fs.delete(hadoop_path, True)
    if not inner:
        _own_paths.discard(folder)
    return True


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the cluster's ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = allocate_folder_path(
            checkpoint_dir or tempfile.gettempdir(), "rosterlake"
        )
    return allocate_folder_path(_scratch_roots[checkpoint_dir], purpose)


def cleanup_scratch_folders(spark: SparkSession) -> None:
    """Delete this process's scratch folders, invalidating any DataFrames that read from them."""
    while _scratch_roots:
        remove_if_owned(spark, _scratch_roots.popitem()[1])


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a Parquet folder that does not exist yet and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_table(rows: DataFrame, folder: str) -> None:
    """Atomically write ``rows`` to a new Parquet folder."""
    # Readers skip names that begin with an underscore.
    staging_path = allocate_folder_path(folder.rpartition("/")[0], "_draft")
    rows.write.parquet(staging_path)
    rename(rows.sparkSession, staging_path, folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in a scratch table that survives executor loss.

    Joins with the result are planned from the table's size on disk: Spark broadcasts it if it is
    small, and otherwise shuffles both sides and lets adaptive execution handle skewed keys.
    """
    return write_table(rows, allocate_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the context exits."""
    folder = allocate_scratch_folder(rows.sparkSession, purpose)
    try:
        yield write_table(rows, folder)
    finally:
        remove_if_owned(rows.sparkSession, folder)
