"""Tests for KeyedTable upserts, views, commits and partition value edge cases."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, when
from pyspark.sql.types import StructType

from rosterlake.functions.places import matches_location
from rosterlake.plans.pruning import get_file_scans, get_formatted_plan
from rosterlake.session import default_setting
from rosterlake.table import catalog, loads
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.users import to_table_rows, to_view_rows, open_users_table
from tests.support import (
    DEFAULT_PLACE,
    at,
    messages,
    make_numbered_versions,
    list_parquet_files,
    record,
    collect_rows,
    updates,
    versions,
)


def content(df, *columns):
    return sorted(collect_rows(df, *(columns or ("id", "email"))))


def read_current_rows(table, *columns):
    return content(table.snapshot().realtime(), *columns)


def test_table_without_commits_is_empty(spark, table):
    assert read_current_rows(table) == content(table.snapshot().read_optimized()) == []
    assert table.journal.history().isEmpty() and table.quarantined().isEmpty()
    assert (
        table.compact() is None and loads.upsert_updates(table, updates(spark)) is None
    )
    with pytest.raises(FileNotFoundError):
        open_users_table(spark, table.folder, must_exist=True)


def test_upsert_keeps_entire_latest_row_by_ordering_field(spark, table):
    first_batch = [
        {"id": "1", "email": "old"},
        {"id": "2", "email": "new", "ingestion_time": at(9)},
    ]
    second_batch = [
        {"id": "1", "ingestion_time": at(2)},
        {"id": "2", "email": "late"},
        {"id": "3"},
    ]
    loads.upsert_updates(table, updates(spark, *first_batch))
    loads.upsert_updates(
        table, updates(spark, *second_batch, {"id": "3", "email": "tied, later"})
    )
    assert read_current_rows(table) == [("1", None), ("2", "new"), ("3", "tied, later")]


def test_compaction_rewrites_only_changed_partitions_and_keeps_old_snapshots(
    spark, table
):
    loads.import_versions(
        table, versions(spark, {"id": "1"}, {"id": "2", "city": "Cold"})
    )
    initial_snapshot = table.snapshot()
    initial_files = list_parquet_files(table.folder)
    loads.upsert_updates(table, updates(spark, {"id": "1", "email": "new"}))
    assert content(table.snapshot().read_optimized()) == [("1", None), ("2", None)]

    assert table.compact().partitions_written == 1 and table.compact() is None
    assert content(table.snapshot().read_optimized()) == [("1", "new"), ("2", None)]
    assert read_current_rows(table) == [("1", "new"), ("2", None)]
    assert content(initial_snapshot.realtime()) == [("1", None), ("2", None)]
    assert initial_files.items() <= list_parquet_files(table.folder).items()
    assert sum("city=Cold" in path for path in list_parquet_files(table.folder)) == 1
    assert [write.rows for write in table.journal.head().newest_bases()] == [1, 1]


def test_failed_compaction_leaves_table_unchanged_and_can_be_retried(
    spark, table, monkeypatch
):
    def fail_append(commit):
        raise OSError("stopped before publishing")

    loads.upsert_updates(table, updates(spark, {"id": "1"}))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table.journal, "append", fail_append)
        table.compact()
    assert content(table.snapshot().read_optimized()) == []
    table.compact()
    assert (
        content(table.snapshot().read_optimized())
        == read_current_rows(table)
        == [("1", None)]
    )


def test_rows_and_rejects_are_committed_atomically(spark, table):
    failing_df = spark.range(1).filter(assert_true(col("id") > 0).isNull())
    with pytest.raises(PySparkException):
        table.upsert(to_table_rows(updates(spark, {"id": "lost"})), rejects=failing_df)
    assert list_parquet_files(table.folder) and read_current_rows(table) == []

    commit = loads.upsert_updates(
        table, updates(spark, {"id": "1"}, {"id": "1"}, {"email": "x"})
    )
    assert (commit.rows_in, commit.rows_written, commit.rows_quarantined) == (3, 1, 1)
    assert read_current_rows(table) == [("1", None)]
    assert content(table.quarantined(), "email", "reason", "commit_no") == [
        ("x", "no_id", 1)
    ]


def test_task_retry_after_partial_write_does_not_duplicate_rows(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    head = loads.import_versions(table, make_numbered_versions(spark, 30_000))
    base_df = table.snapshot().read_optimized()
    commit = table.rewrite(
        head, base_df.mapInArrow(fail_on_first_attempt, base_df.schema)
    )
    assert commit.rows_written == table.snapshot().realtime().count() == 30_000


def test_only_skewed_partition_is_split_across_write_tasks(spark, table):
    city = when(col("version_id") > 50, "Hot").otherwise("Small")
    with default_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"
    ):
        loads.import_versions(table, make_numbered_versions(spark, 40_000, city=city))
    file_counts = Counter(
        Path(path).parent.name for path in list_parquet_files(table.folder)
    )
    assert file_counts["city=Hot"] >= 4 and file_counts["city=Small"] == 1


def test_special_partition_values_round_trip(spark, table):
    cities = ["", "001", "1e3", "null", "a/b=c %", "~", "é", "x" * 999]
    cities.append("__HIVE_DEFAULT_PARTITION__")
    table.upsert(
        to_table_rows(versions(spark, *({"id": "1", "city": city} for city in cities)))
    )
    assert table.compact().partitions_written == len(cities)
    assert read_current_rows(table, "city") == sorted((city,) for city in cities)
    assert table.snapshot().realtime().filter(col("city") == "x" * 999).count() == 1
    for city in cities:
        partition_df = (
            table.snapshot()
            .under(DEFAULT_PLACE["country"], DEFAULT_PLACE["state"], city)
            .realtime()
        )
        assert (
            content(partition_df, "city") == [(city,)]
            and len(partition_df.inputFiles()) == 1
        )


def test_snapshot_partition_prefix_matches_only_whole_values(spark, table):
    states = ["Tam", "Tam", "Tamberel"]
    rows = [
        {"id": "1", "state": state, "city": str(n)} for n, state in enumerate(states)
    ]
    loads.import_versions(table, versions(spark, *rows))
    snapshot = table.snapshot()
    assert content(
        snapshot.under(DEFAULT_PLACE["country"], "Tam").realtime(), "city"
    ) == [("0",), ("1",)]
    assert (
        snapshot.under().realtime().count() == 3
        and snapshot.under("Vel").realtime().isEmpty()
    )


def test_columns_can_be_added_and_reordered_between_commits(spark, table):
    loads.import_versions(table, versions(spark, {"id": "1", "email": "old"}))
    schema = StructType(table.layout.schema.fields[::-1]).add("nickname", "string")
    evolved_table = KeyedTable(
        spark, table.folder, replace(table.layout, schema=schema)
    )
    updates_df = to_table_rows(updates(spark, {"id": "2", "email": "new"}))
    evolved_table.upsert(updates_df.withColumn("nickname", lit("Two")))
    assert (
        read_current_rows(table)
        == read_current_rows(evolved_table)
        == [("1", "old"), ("2", "new")]
    )
    assert read_current_rows(evolved_table, "id", "nickname") == [
        ("1", None),
        ("2", "Two"),
    ]


def test_import_versions_requires_empty_table(spark, table):
    loads.import_versions(table, versions(spark, {"id": "1"}))
    with pytest.raises(ValueError, match="already holds rows"):
        loads.import_versions(table, versions(spark, {"id": "2"}))


def test_global_upsert_moves_user_to_new_partition_and_back(spark, table):
    initial_df = versions(spark, {"id": "1", "city": "A"}, {"id": "2", "city": "A"})
    loads.import_versions(table, initial_df)
    for day, city, expected_city in [
        (3, "B", "B"),
        (2, "C", "B"),
        (4, "A", "A"),
        (4, "A", "A"),
    ]:
        update = {"id": "1", "city": city, "ingestion_time": at(day)}
        loads.upsert_updates_globally(table, updates(spark, update))
        assert read_current_rows(table, "id", "city") == [
            ("1", expected_city),
            ("2", "A"),
        ]
    table.compact()
    assert content(table.snapshot().read_optimized(), "id", "city") == [
        ("1", "A"),
        ("2", "A"),
    ]


def test_emptied_partition_stays_empty_after_compaction(spark, table):
    loads.import_versions(table, versions(spark, {"id": "1", "city": "A"}))
    loads.upsert_updates_globally(table, updates(spark, {"id": "1", "city": "B"}))
    table.compact()
    assert (
        read_current_rows(table, "city")
        == content(table.snapshot().read_optimized(), "city")
        == [("B",)]
    )


def test_backfill_respects_offset_range_and_is_idempotent(spark, table):
    log_df = messages(
        spark, [record("0"), record("1"), "oops", record("3"), record("4")]
    )
    for _ in range(2):
        loads.backfill_messages(table, log_df, first_offset=1, last_offset=3)
        ingestion_times = read_current_rows(table, "id", "ingestion_time")
        assert ingestion_times == [("1", at(seconds=1)), ("3", at(seconds=3))]
        assert (table.journal.head().commit_no, table.journal.head().running_total) == (
            1,
            3,
        )
    assert loads.backfill_messages(table, log_df, log_partition=1) is None
    assert collect_rows(table.quarantined(), "msg_value", "reason") == [
        (b"oops", "not_object")
    ]


def test_small_delta_is_merged_without_shuffling_base(spark, table):
    base_rows = [{"id": str(number), "ingestion_time": at(5)} for number in range(200)]
    loads.import_versions(table, versions(spark, *base_rows))
    changes = [{"id": "1", "ingestion_time": at(6)}, {"id": "2"}, {"id": "new"}]
    loads.upsert_updates(
        table, updates(spark, *({**row, "email": "x"} for row in changes))
    )
    view_df = table.snapshot().realtime()
    assert "LeftAnti" in get_formatted_plan(view_df) and view_df.count() == 201
    assert content(view_df.filter("email IS NOT NULL")) == [("1", "x"), ("new", "x")]


def test_place_and_path_filters_prune_partitions_in_both_views(spark, table):
    rows = [{"id": "1"}, {"id": "1", "city": "Other"}, {"id": "1", "state": "Far"}]
    loads.import_versions(table, versions(spark, *rows))
    loads.upsert_updates(table, updates(spark, *rows))
    snapshot = table.snapshot()
    path_col = col("partition_path")
    for view_df, files_per_partition in [
        (snapshot.read_optimized(), 1),
        (snapshot.realtime(), 2),
    ]:
        for condition, partition_count in [
            (matches_location(DEFAULT_PLACE["country"], DEFAULT_PLACE["state"]), 2),
            (matches_location(**DEFAULT_PLACE), 1),
            (path_col == "/".join(DEFAULT_PLACE.values()), 1),
            (path_col == "/".join(map("=".join, DEFAULT_PLACE.items())), 0),
        ]:
            filtered_df = to_view_rows(view_df).filter(condition)
            files_read = sum(scan.files_read for scan in get_file_scans(filtered_df))
            assert (filtered_df.count(), files_read) == (
                partition_count,
                partition_count * files_per_partition,
            )


def test_partition_sync_adds_only_new_partitions(spark, tmp_path):
    partitions_df = spark.sql(
        """VALUES ('a/b/c', true, 'a', 'b', 'c'), ('a/b/', true, 'a', 'b', ''),
                  ('a/b', false, NULL, NULL, NULL)"""
    ).toDF("partition_path", "is_valid", "country", "state", "city")
    assert (
        catalog.sync_partitions(partitions_df.filter("city = 'c'"), str(tmp_path)) == 1
    )
    assert catalog.sync_partitions(partitions_df, str(tmp_path)) == 1
    assert catalog.sync_partitions(partitions_df, str(tmp_path)) == 0


def test_partition_folders_use_normalized_place_names(spark, table):
    loads.upsert_updates(
        table, updates(spark, {"id": "1", "state": None, "city": "St. Vok"})
    )
    [path] = list_parquet_files(table.folder)
    assert Path(path).parts[-4:-1] == (
        "country=Velmora",
        "state=unknown",
        "city=St__Vok",
    )
