"""Loads and compactions deduplicate rows in the same shuffle that partitions them for writing."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from rosterlake.plans.pruning import get_formatted_plan
from rosterlake.queries.analyst import register_user_views
from rosterlake.session import ADVISORY_PARTITION_SIZE_CONF, default_setting
from rosterlake.sources import partitioned
from rosterlake.table import loads
from rosterlake.table.files import repartition_for_write
from rosterlake.table.settings import TableSettings
from rosterlake.table.users import to_table_rows, open_users_table
from tests.support import (
    at,
    to_multiset,
    make_numbered_versions,
    collect_rows,
    updates,
    versions,
)


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffle count of each write's plan, excluding single-partition exchanges."""
    shuffle_counts = []
    original_write = partitioned.write_partitions

    def counting_write(df, *args):
        plan = get_formatted_plan(df)
        exchanges = re.findall(r"^\(\d+\) Exchange\b", plan, re.MULTILINE)
        shuffle_counts.append(len(exchanges) - plan.count("Arguments: SinglePartition"))
        original_write(df, *args)

    monkeypatch.setattr(partitioned, "write_partitions", counting_write)
    return shuffle_counts


def test_register_user_views_writes_base_data_in_one_shuffle(
    spark, sample_dir, shuffles
):
    register_user_views(spark, sample_dir)
    assert shuffles == [1, 2]


def test_bucketed_table_load_and_compaction_use_one_shuffle_each(
    spark, tmp_path, shuffles
):
    table = open_users_table(spark, str(tmp_path), TableSettings(buckets=2))
    loads.import_versions(table, versions(spark, {"id": "1"}, {"id": "2"}, {"id": "2"}))
    updates_df = updates(
        spark, {"id": "1", "email": "new"}, {"id": "3", "city": "Other"}
    )
    loads.upsert_updates(table, updates_df)
    table.compact()
    assert shuffles == [1, 2, 1]
    stored_rows = collect_rows(
        table.snapshot().read_optimized(), "id", "email", "input_rows"
    )
    assert sorted(stored_rows) == [("1", "new", 1), ("2", None, 2), ("3", None, 1)]


def test_hot_key_in_hot_partition_is_deduplicated_without_task_skew(spark, tmp_path):
    table = open_users_table(spark, str(tmp_path), TableSettings(buckets=2))
    version_id = col("version_id")
    user_id = when(version_id > 4_000, "hot").otherwise(
        (version_id % 3_000).cast("string")
    )
    skewed_df = to_table_rows(make_numbered_versions(spark, 6_000, id=user_id))
    with default_setting(spark, ADVISORY_PARTITION_SIZE_CONF, "150k"):
        rows_per_task = Counter(
            collect_rows(
                repartition_for_write(table.snapshot(), skewed_df), spark_partition_id()
            )
        )
        assert max(rows_per_task.values()) < 1.2 * table.snapshot().task_rows < 1_000
        commit = table.load(skewed_df)
        table.upsert(skewed_df.withColumn("email", lit("again")))
        table.compact()
    assert (commit.rows_in, commit.rows_written) == (6_000, 3_001)
    latest_version_by_id = {str(n % 3_000): n for n in range(1, 4_001)} | {"hot": 6_000}
    stored_rows = collect_rows(
        table.snapshot().read_optimized(), "id", "version_id", "email"
    )
    assert to_multiset(stored_rows) == to_multiset(
        (*id_and_version, "again") for id_and_version in latest_version_by_id.items()
    )


def test_repartition_for_write_skips_mostly_duplicate_input(spark, table):
    df = to_table_rows(
        make_numbered_versions(spark, 90, id=(col("version_id") % 9).cast("string"))
    )
    assert repartition_for_write(table.snapshot(), df) is df


def test_load_and_compaction_handle_null_keys_duplicates_and_special_partition_values(
    spark, table
):
    assert loads.import_versions(table, versions(spark)) is None
    edge_cases_df = versions(
        spark,
        {"id": None, "ingestion_time": at(2)},
        {"id": None, "ingestion_time": None},
        {"id": "", "city": ""},
        {"id": "", "city": "a/b=c %"},
    )
    assert loads.import_versions(table, edge_cases_df.union(edge_cases_df)).rows_in == 8
    expected = [(None, "Korvassa", 0, 4), ("", "", 2, 2), ("", "a/b=c %", 3, 2)]
    columns = "id", "city", "version_id", "input_rows"
    assert to_multiset(
        collect_rows(table.snapshot().read_optimized(), *columns)
    ) == to_multiset(expected)
    table.upsert(to_table_rows(edge_cases_df.union(edge_cases_df)))
    table.compact()
    assert to_multiset(
        collect_rows(table.snapshot().read_optimized(), *columns)
    ) == to_multiset(expected)
