"""Tests that writes respect the table's bucketing and file size settings."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, sha2
from rosterlake.maintenance.compaction import MaintenancePolicy
from rosterlake.table import loads
from rosterlake.table.keyed import KeyedTable
from rosterlake.table.settings import TableSettings
from rosterlake.table.sizes import compute_file_stats
from rosterlake.table.users import USERS_LAYOUT, to_table_rows
from tests.support import (
    make_numbered_versions,
    list_parquet_files,
    collect_rows,
    updates,
    versions,
)

UNPARTITIONED_LAYOUT = replace(USERS_LAYOUT, partition_by=())


@pytest.mark.parametrize(
    ("layout", "buckets"), [(USERS_LAYOUT, 2), (UNPARTITIONED_LAYOUT, None)]
)
def test_reopened_table_respects_persisted_file_size_limit(
    spark, tmp_path, layout, buckets
):
    max_bytes = 100_000
    address = sha2(col("version_id").cast("string"), 512)
    KeyedTable(spark, str(tmp_path), layout).configure(
        TableSettings(buckets, max_file_bytes=max_bytes)
    )
    table = KeyedTable(spark, str(tmp_path), layout)
    table.upsert(to_table_rows(make_numbered_versions(spark, 4_000, address=address)))
    file_stats = compute_file_stats(table.snapshot(table.compact())).collect()
    assert (
        len(file_stats) == (buckets or 1)
        and sum(row.row_count for row in file_stats) == 4_000
    )
    assert all(
        1 < row.file_count <= 1 + 2 * row.total_bytes // max_bytes for row in file_stats
    )
    assert (
        max(Path(path).stat().st_size for path in list_parquet_files(tmp_path))
        <= max_bytes
    )


def test_lookup_scan_size_stays_bounded_as_state_grows(spark, tmp_path):
    settings = TableSettings(buckets=1, rows_per_bucket=100)
    state_table = KeyedTable(spark, str(tmp_path), UNPARTITIONED_LAYOUT, settings)
    for row_count in (300, 4_800):
        state_table.upsert(to_table_rows(make_numbered_versions(spark, row_count)))
        MaintenancePolicy(min_commits=1).run(state_table)
        matched_df = state_table.snapshot().realtime_for(
            updates(spark, {"id": "7"}, {"id": "77"}), ["id"]
        )
        assert sorted(collect_rows(matched_df, "id")) == [("7",), ("77",)]
        assert spark.read.parquet(*matched_df.inputFiles()).count() <= 2 * 100
        assert state_table.snapshot().realtime().count() == row_count
