"""Tests that permanent metastore views match the library's snapshot reads."""

import uuid
from functools import partial

import pytest
from rosterlake.plans.pruning import get_file_scans
from rosterlake.streaming.ingest import start_ingest
from rosterlake.streaming.replay import replay
from rosterlake.table import loads
from rosterlake.table.metastore import publish_views
from rosterlake.table.users import to_view_rows
from tests.support import (
    at,
    to_multiset,
    messages,
    record,
    collect_rows,
    updates,
    versions,
)


@pytest.fixture
def database(spark):
    name = f"lake_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def assert_published(table, database):
    snapshot = table.snapshot()
    client_session = table.spark.newSession()
    realtime_df = snapshot.realtime()
    views = {
        "users": realtime_df,
        "users_rt": realtime_df,
        "users_ro": snapshot.read_optimized(),
    }
    for name, df in views.items():
        assert to_multiset(
            collect_rows(client_session.table(f"{database}.{name}"))
        ) == to_multiset(collect_rows(to_view_rows(df)))


def test_views_read_published_commit_and_prune_partitions(spark, table, database):
    rows = [{"id": "1"}, {"id": "1", "state": "Far"}]
    loads.import_versions(table, versions(spark, *rows))
    loads.upsert_updates(table, updates(spark, *rows))
    publish_views(table, database)
    unpublished_row = {"id": "2", "state": "Far", "ingestion_time": at(2)}
    loads.upsert_updates(table, updates(spark, unpublished_row))
    result_df = spark.sql(
        f"SELECT id, ingestion_time FROM {database}.users WHERE state = 'Far'"
    )
    assert collect_rows(result_df) == [("1", at())]
    assert sum(scan.files_read for scan in get_file_scans(result_df)) == 2


def test_publishing_updates_metastore_incrementally(spark, table, database):
    loads.import_versions(
        table, versions(spark, {"id": "1"}, {"id": "2", "city": "Cold"})
    )
    for _ in range(3):
        loads.upsert_updates(table, updates(spark, {"id": "1"}))
        table.compact()
        publish_views(table, database)
    [files_table] = spark.sql(
        f"SHOW TABLES IN {database} LIKE 'users_files*'"
    ).collect()
    # The cold partition, plus the current and previous base versions of the updated partition.
    assert spark.sql(f"SHOW PARTITIONS {database}.{files_table.tableName}").count() == 3
    assert "Cold" not in spark.sql(f"SHOW CREATE TABLE {database}.users_rt").first()[0]
    assert_published(table, database)


def test_ingest_keeps_views_up_to_date(spark, table, database, tmp_path):
    batches = [messages(spark, [record(str(offset))], offset) for offset in range(3)]
    checkpoint = f"{tmp_path}/checkpoint"
    ingest = partial(
        start_ingest, table=table, checkpoint=checkpoint, database=database
    )
    replay(batches, f"{tmp_path}/log", ingest)
    assert spark.table(f"{database}.users_rt").count() == 3
    assert spark.table(f"{database}.users_ro").count() == 2


def test_rejects_sql_injection_in_database_name(table):
    with pytest.raises(ValueError, match="not a database name"):
        publish_views(table, "default.other AS SELECT 1 --")
