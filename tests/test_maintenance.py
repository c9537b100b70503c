"""Tests for table maintenance: cleanup, file sizing, repair and data layout."""

import shutil
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    sha2,
    when,
)
from rosterlake.maintenance.buckets import BucketedUsers
from rosterlake.maintenance.clustering import write_z_ordered
from rosterlake.maintenance.compaction import PROPORTIONAL_POLICY, WRITES_PER_MERGE
from rosterlake.maintenance.repair import remove_moved_rows, repair_states
from rosterlake.maintenance.sizing import resize_files
from rosterlake.maintenance.statistics import (
    create_range_clustered_copy,
    prune_files_by_range,
    index_base_files,
    scan_base_range,
)
from rosterlake.plans.pruning import get_file_scans
from rosterlake.schemas import CITY_SCHEMA
from rosterlake.table import loads
from rosterlake.table.index import read_saved_stats
from tests.support import (
    DEFAULT_PLACE,
    at,
    to_multiset,
    make_df,
    list_parquet_files,
    collect_rows,
    updates,
    versions,
)


@pytest.fixture
def compacted_thrice(spark, table):
    for i, cities in enumerate([("Busy", "Quiet"), ("Busy",), ("Busy",)]):
        rows = [{"id": str(i), "city": city} for city in cities]
        loads.upsert_updates(table, updates(spark, *rows))
        table.compact()
    return table


@pytest.fixture(scope="module")
def many_versions(spark):
    """9,000 users with poorly compressible addresses, nearly all of them in one city."""
    version_id = col("version_id")
    columns = {
        "id": version_id.cast("string"),
        "address": sha2(version_id.cast("string"), 512),
        "city": when(version_id < 20, "Small").otherwise("Hot"),
    }
    generated_ids = explode(sequence(lit(1), lit(9_000)))
    return (
        versions(spark, {}).withColumn("version_id", generated_ids).withColumns(columns)
    )


def test_compaction_merges_small_changes_without_rewriting_large_base(
    spark, table, many_versions
):
    original_bases = loads.import_versions(table, many_versions).bases
    for i in range(WRITES_PER_MERGE):
        update = {"id": "99", "city": "Hot", "email": str(i)}
        loads.upsert_updates(
            table, updates(spark, update, {"id": f"new-{i}", "city": "Hot"})
        )
        PROPORTIONAL_POLICY.run(table)
    head = table.journal.head()
    users_df = table.snapshot().realtime()
    assert head.bases == original_bases and [write.rows for write in head.changes] == [
        WRITES_PER_MERGE + 1
    ]
    assert collect_rows(users_df.filter("id = '99'"), "email") == [
        (str(WRITES_PER_MERGE - 1),)
    ]
    assert users_df.count() == many_versions.count() + WRITES_PER_MERGE


def test_remove_moved_rows_drops_stale_rows_and_is_idempotent(spark, table):
    city_history = [{"id": "1", "city": city} for city in "ABC"]
    loads.import_versions(
        table, versions(spark, *city_history, {"id": "2", "city": "A"})
    )
    commit = remove_moved_rows(table)
    assert (commit.rows_in, commit.rows_written) == (0, 2) and remove_moved_rows(
        table
    ) is None
    assert sorted(collect_rows(table.snapshot().realtime(), "id", "city")) == [
        ("1", "C"),
        ("2", "A"),
    ]


def test_resize_splits_and_merges_files_only_where_needed(table, many_versions):
    loads.import_versions(table, many_versions)
    original_rows = to_multiset(collect_rows(table.snapshot().realtime()))
    for max_file_bytes in (60_000, 400_000, 10_000_000):
        for stats in resize_files(table, max_file_bytes).collect():
            assert stats.largest_file_bytes <= max_file_bytes
            assert stats.file_count <= 1 + 2 * stats.total_bytes // max_file_bytes
        assert to_multiset(collect_rows(table.snapshot().realtime())) == original_rows
    assert table.journal.head().commit_no >= 4
    assert sum("city=Small" in path for path in list_parquet_files(table.folder)) == 1


def test_resize_raises_when_size_limit_is_too_small(spark, table):
    loads.import_versions(table, versions(spark, {"id": "1"}))
    with pytest.raises(ValueError, match="do not fit"):
        resize_files(table, 2_000)


def test_id_lookup_scans_only_one_bucket(many_versions, tmp_path):
    bucketed = BucketedUsers.write(
        many_versions.filter("city = 'Hot'"), str(tmp_path / "buckets")
    )
    result_df = bucketed.find("777")
    assert collect_rows(result_df, "version_id") == [(777,)]
    assert [
        (scan.files_read, scan.files_listed) for scan in get_file_scans(result_df)
    ] == [(1, 8)]


def test_base_files_have_bloom_filter_on_id(table, many_versions):
    loads.import_versions(table, many_versions)
    [small_file] = [
        path for path in list_parquet_files(table.folder) if "city=Small" in path
    ]
    probe_sql = "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'id', ?)"
    with duckdb.connect() as conn:
        assert conn.execute(probe_sql, [small_file, "7"]).fetchall() == [(False,)]
        assert conn.execute(probe_sql, [small_file, "777"]).fetchall() == [(True,)]
    assert Path(small_file).stat().st_size < 20_000


def test_range_scan_prunes_files_using_column_stats(spark, table, tmp_path):
    names_by_city = {
        "Early": ["Ada", "Bo"],
        "Around": ["Jo", "Lu"],
        "Hit": ["Kai", "Kb"],
        "Blank": [None],
    }
    rows = [
        {"id": str(name), "firstname": name, "city": city}
        for city in names_by_city
        for name in names_by_city[city]
    ]
    loads.import_versions(table, versions(spark, *rows))
    stats = index_base_files(table.snapshot(), str(tmp_path / "stats"))
    result_df = scan_base_range(table.snapshot(), stats, "firstname", "Ka", "Kb")
    assert collect_rows(result_df, "firstname") == [("Kai",)]
    assert {Path(path).parent.name for path in result_df.inputFiles()} == {
        "city=Around",
        "city=Hit",
    }

    loads.upsert_updates(
        table, updates(spark, {"id": "new", "firstname": "Ka", "city": "Early"})
    )
    table.compact()
    stale_index_result_df = scan_base_range(
        table.snapshot(), stats, "firstname", "Ka", "Kb"
    )
    assert sorted(collect_rows(stale_index_result_df, "firstname")) == [
        ("Ka",),
        ("Kai",),
    ]


def test_range_scan_prunes_files_within_partition(table, many_versions, tmp_path):
    head = loads.import_versions(
        table, many_versions.withColumn("firstname", col("address"))
    )
    table.rewrite(
        head, table.snapshot().read_optimized().repartitionByRange(8, "firstname")
    )
    source_snapshot = table.snapshot()
    copy_snapshot = create_range_clustered_copy(
        source_snapshot, "firstname", str(tmp_path / "copy")
    ).snapshot()
    expected = to_multiset(
        collect_rows(many_versions.filter("address LIKE 'a1%'"), "id")
    )
    for snapshot, stats in [
        (source_snapshot, index_base_files(source_snapshot, str(tmp_path / "stats"))),
        (copy_snapshot, read_saved_stats(copy_snapshot)),
    ]:
        result_df = scan_base_range(snapshot, stats, "firstname", "a1", "a2")
        candidate_files = collect_rows(
            prune_files_by_range(stats, "firstname", "a1", "a2"), "file_name"
        )
        assert to_multiset(
            (Path(path).name,) for path in result_df.inputFiles()
        ) == to_multiset(candidate_files)
        assert (
            len(candidate_files) <= 4
            and to_multiset(collect_rows(result_df, "id")) == expected
        )


def test_z_order_colocates_values_of_both_columns(spark, tmp_path):
    grid_df = spark.range(4_097).selectExpr(
        "id", "nullif(id div 64, 64) AS x", "string(id % 64) AS y"
    )
    clustered_df = write_z_ordered(
        grid_df, ["x", "y"], ["id"], str(tmp_path / "copy"), files=16
    )
    assert to_multiset(collect_rows(clustered_df, "id", "x", "y")) == to_multiset(
        collect_rows(grid_df)
    )
    for column in ("x", "y"):
        files_per_value_df = clustered_df.groupBy(column).agg(
            count_distinct("file_no").alias("files")
        )
        assert files_per_value_df.agg(avg("files")).first()[0] < 7
    z_values = [
        z_value
        for path in sorted(list_parquet_files(tmp_path))
        for (z_value,) in collect_rows(
            spark.read.schema(clustered_df.schema).parquet(path), "z_value"
        )
    ]
    assert z_values == sorted(z_values) and len(list_parquet_files(tmp_path)) == 16


def test_repair_states_moves_rows_in_one_commit_and_is_idempotent(spark, table):
    unknown_state_rows = [
        {"id": user_id, "state": "unknown", "ingestion_time": at(5)}
        for user_id in "abc"
    ]
    conflicting_rows = [
        {"id": "b", "ingestion_time": at(4)},
        {"id": "c", "ingestion_time": at(6)},
    ]
    unmatched_row = {"id": "d", "state": "unknown", "city": "Nowhere"}
    loads.import_versions(
        table, versions(spark, *unknown_state_rows, *conflicting_rows, unmatched_row)
    )
    cities_df = make_df(spark, [DEFAULT_PLACE], CITY_SCHEMA)

    outcomes = dict(collect_rows(repair_states(table, cities_df), "id", "outcome"))
    assert outcomes == {"a": "moved", "b": "replaced", "c": "dropped"}
    assert sorted(
        collect_rows(table.snapshot().realtime(), "id", "state", "version_id")
    ) == [
        ("a", "Tamberel", 0),
        ("b", "Tamberel", 1),
        ("c", "Tamberel", 4),
        ("d", "unknown", 5),
    ]
    assert (
        repair_states(table, cities_df).isEmpty()
        and table.journal.head().commit_no == 2
    )
