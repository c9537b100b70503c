"""Views over a table represented by all of its committed rows and its commit history.

``versions`` has every row ever written, unmerged; ``commits`` has one row per write or compaction.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rosterlake.operators.latest import latest
from rosterlake.schemas import MERGE_KEY, VERSION_ORDER

_MIN_COMMIT_ID = -(2**63)


def get_current_rows(versions: DataFrame) -> DataFrame:
    """Return the real-time view: the latest version of each key, compacted or not."""
    return latest(versions, MERGE_KEY, VERSION_ORDER)


def completed(commits: DataFrame) -> DataFrame:
    """Return completed commits, excluding failed and in-flight ones."""
    return commits.filter(col("outcome") == "completed")


def get_last_compaction_id(commits: DataFrame) -> DataFrame:
    """Return one row with the last completed compaction's id, or ``_MIN_COMMIT_ID`` if none."""
    compactions_df = completed(commits).filter(col("commit_kind") == "compaction")
    return compactions_df.agg(coalesce(F.max("commit_id"), lit(_MIN_COMMIT_ID)))


def is_compacted(commits: DataFrame) -> Column:
    """Return a predicate for versions committed before a completed compaction."""
    return col("commit_id") < get_last_compaction_id(commits).scalar()


def get_compacted_rows(versions: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the read-optimized view: the table as of its last completed compaction."""
    return get_current_rows(versions.filter(is_compacted(commits)))


def get_versions_visible_at(
    versions: DataFrame, commits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the versions whose commit had completed by ``as_of``, with its ``finished_at``."""
    completed_df = completed(commits).filter(col("finished_at") <= lit(as_of))
    # The join determines visibility; this bound only lets the scan skip files of later commits.
    max_commit_id = lit(completed_df.agg(F.max("commit_id")).first()[0])
    candidates_df = versions.filter(col("commit_id") <= max_commit_id)
    return candidates_df.join(
        completed_df.select("commit_id", "finished_at"), "commit_id"
    )


def get_rows_as_of(
    versions: DataFrame, commits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the real-time view as readers saw it at ``as_of``."""
    return get_current_rows(
        get_versions_visible_at(versions, commits, as_of).drop("finished_at")
    )
