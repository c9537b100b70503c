"""Change reports derived from the full version history of the users table."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from rosterlake import storage
from rosterlake.functions.dates import time_between
from rosterlake.functions.places import partition_path
from rosterlake.operators.blocked import BlockedWindow, get_block_count
from rosterlake.operators.latest import latest
from rosterlake.operators.narrowing import prefilter_by_keys
from rosterlake.operators.ranges import find_hot_groups
from rosterlake.schemas import (
    DETAIL_FIELDS,
    MERGE_KEY,
    PLACE,
    USER_FIELDS,
    USER_KEY,
    VERSION_ORDER,
)
from rosterlake.table.versions import (
    get_current_rows,
    is_compacted,
    get_versions_visible_at,
)

_INTERVAL_FIELDS = ("version_id", "email", "phone", *PLACE)


def compute_commit_totals(versions: DataFrame, commits: DataFrame) -> DataFrame:
    """Return row and partition counts per delta commit, with running totals of committed rows.

    ``run_total`` accumulates within each run, and ``overall_total`` over the table's full history.
    """
    commit_counts = (
        versions.groupBy("commit_id", *PLACE)
        .count()
        .groupBy("commit_id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("partition_count"))
    )
    delta_commits = (
        commits.filter(col("commit_kind") == "delta")
        .select("commit_id", "run_id", "batch_no", "outcome")
        .join(commit_counts, "commit_id", "left")
        .fillna(0, ["row_count", "partition_count"])
    )
    totals = storage.materialize(delta_commits, "commit-rows")
    committed_rows = when(col("outcome") == "completed", col("row_count")).otherwise(0)
    for name, partition_cols in {"run_total": ["run_id"], "overall_total": []}.items():
        window = BlockedWindow.by_position(partition_cols, "commit_id")
        totals = window.apply(totals, **{name: window.running_sum(committed_rows)})
    return totals


def compute_net_changes(
    versions: DataFrame, commits: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the net inserts and updates between the snapshots as of ``since`` and ``until``.

    A single aggregation finds both states of each key. For versions committed by ``since``, only
    the ordering columns are aggregated.
    """
    is_old = col("finished_at") <= lit(since)
    sort_key = struct(*VERSION_ORDER).alias("order")
    old, new = col("old"), col("new")
    return (
        get_versions_visible_at(versions, commits, until)
        .groupBy(*MERGE_KEY)
        .agg(
            F.max(when(is_old, sort_key)).alias("old"),
            F.max(when(~is_old, struct(sort_key, *DETAIL_FIELDS))).alias("new"),
        )
        .filter(new.isNotNull() & (old.isNull() | (new["order"] > old)))
        .select(*USER_KEY, "new.*", old)
        .select(
            *USER_FIELDS,
            when(old.isNull(), "insert").otherwise("update").alias("change_kind"),
            "order.version_id",
            old["version_id"].alias("old_version_id"),
        )
    )


def compute_view_staleness(versions: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the keys that are missing or outdated in the read-optimized view, with their lag.

    The real-time and read-optimized views can differ only on keys with an uncompacted version, so
    only those keys are shuffled.
    """
    compacted = is_compacted(commits)
    sort_key = struct(*VERSION_ORDER)
    lag_seconds = time_between(
        "seconds", col("ro.ingestion_time"), col("rt.ingestion_time")
    )
    return (
        prefilter_by_keys(versions, versions.filter(~compacted), MERGE_KEY)
        .withColumn("compacted", when(compacted, sort_key))
        .groupBy(*MERGE_KEY)
        .agg(F.max(sort_key).alias("rt"), F.max("compacted").alias("ro"))
        .filter(~col("rt").eqNullSafe(col("ro")))
        .select(
            *USER_KEY,
            when(col("ro").isNull(), "missing").otherwise("outdated").alias("problem"),
            col("rt.version_id").alias("rt_version_id"),
            col("ro.version_id").alias("ro_version_id"),
            lag_seconds.alias("behind_seconds"),
        )
    )


def build_history_intervals(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per user, with a new numbered interval for any field change.

    Versions of non-skewed ids are shuffled once and sorted in one task per user. Versions of the
    few hot ids are split into time ranges and processed across many tasks.
    """
    key_cols, order_cols = ["id"], ["ingestion_time"]
    hot_groups = find_hot_groups(
        versions, key_cols, order_cols, get_block_count(versions)
    )

    unskewed_versions = _deduplicate_by_timestamp(
        versions.filter(~hot_groups.is_hot).repartition("id")
    )
    user_window = BlockedWindow(key_cols, order_cols)
    unskewed_intervals = _build_validity_intervals(
        _filter_changed_versions(unskewed_versions, user_window), user_window
    )

    hot_versions = _deduplicate_by_timestamp(
        versions.filter(hot_groups.is_hot)
    ).withColumn("stretch", hot_groups.piece)
    hot_window = BlockedWindow(key_cols, order_cols, col("stretch"))
    with storage.materialized(hot_versions, "hot-versions") as materialized_df:
        hot_changes = storage.materialize(
            _filter_changed_versions(materialized_df, hot_window), "hot-openings"
        )
    return unskewed_intervals.union(_build_validity_intervals(hot_changes, hot_window))


def _deduplicate_by_timestamp(versions: DataFrame) -> DataFrame:
    return latest(versions, ["id", "ingestion_time"], ["version_id"])


def _filter_changed_versions(versions: DataFrame, window: BlockedWindow) -> DataFrame:
    """Keep versions that differ from the previous one, dropping fields unused by intervals."""
    content = struct(*DETAIL_FIELDS, *PLACE)
    return (
        window.apply(versions, before=window.lag(content))
        .filter(~content.eqNullSafe(col("before")))
        .drop(
            "before", *(name for name in DETAIL_FIELDS if name not in _INTERVAL_FIELDS)
        )
    )


def _build_validity_intervals(changes: DataFrame, window: BlockedWindow) -> DataFrame:
    valid_from = col("ingestion_time")
    intervals = window.apply(
        changes,
        interval_no=window.running_sum(lit(1)),
        valid_to=window.lead(valid_from),
    )
    return intervals.select(
        "id",
        "interval_no",
        *_INTERVAL_FIELDS,
        valid_from.alias("valid_from"),
        "valid_to",
    )


def aggregate_location_changes(versions: DataFrame) -> DataFrame:
    """Return the move count, distinct users and latest move time per origin and destination."""
    locations = versions.select("id", *VERSION_ORDER, partition_path().alias("to_path"))
    user_window = BlockedWindow.by_range(locations, ["id"], VERSION_ORDER)
    return (
        user_window.apply(locations, from_path=user_window.lag(col("to_path")))
        .filter(col("from_path") != col("to_path"))
        .groupBy("from_path", "to_path")
        .agg(
            count("*").alias("move_count"),
            count_distinct("id").alias("user_count"),
            F.max("ingestion_time").alias("last_move"),
        )
    )


def find_superseded_location_rows(versions: DataFrame) -> DataFrame:
    """Return current rows whose user has a newer row in another partition, with that path."""
    version = struct(*VERSION_ORDER, partition_path().alias("path"))
    # The window gets one current row per table partition, regardless of an id's version count.
    latest_version = F.max(version).over(Window.partitionBy("id"))
    return (
        get_current_rows(versions)
        .withColumn("newest", latest_version)
        .filter(col("version_id") != col("newest.version_id"))
        .select(
            *USER_KEY,
            "ingestion_time",
            col("newest.path").alias("latest_path"),
            col("newest.ingestion_time").alias("latest_time"),
        )
    )
