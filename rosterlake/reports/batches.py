"""Micro-batch metrics derived from a table's commit history and data files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from rosterlake import storage
from rosterlake.operators.blocked import BlockedWindow
from rosterlake.table.keyed import KeyedTable


def summarize_batch_outcomes(table: KeyedTable) -> DataFrame:
    """Return the outcome and message count of each batch since the last compaction or merge.

    Failed batches are included. ``running_total`` is the cumulative message count of completed
    batches, and ``table_rows`` is the number of distinct keys ingested as of each batch.
    """
    snapshot = table.snapshot()
    history = table.journal.history()
    new_key_counts = (
        snapshot.scan(snapshot.commit.newest_bases() + snapshot.commit.changes)
        .groupBy(*table.layout.key)
        .agg(F.min("commit_no").alias("commit_no"))
        .groupBy("commit_no")
        .agg(count("*").alias("new_keys"))
    )
    commits = history.join(new_key_counts, "commit_no", "left").fillna(0, ["new_keys"])
    commits = storage.materialize(commits, "new-keys")
    # Compaction keeps only the latest row per key, so the commit that first inserted it is lost.
    compactions = commits.filter(col("commit_kind").isin("compaction", "merge"))
    last_compaction_no = coalesce(compactions.agg(F.max("commit_no")).scalar(), lit(0))
    commit_window = BlockedWindow.by_position([], "commit_no")
    return (
        commit_window.apply(
            commits, table_rows=commit_window.running_sum(col("new_keys"))
        )
        .filter(col("batch_no").isNotNull() & (col("commit_no") > last_compaction_no))
        .select(
            col("batch_no").cast("int"),
            "outcome",
            col("rows_in").alias("message_count"),
            "running_total",
            "table_rows",
        )
    )
