"""Tests for erasing users from storage and incrementally refreshing the table mirror."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterlake import storage
from rosterlake.maintenance.erasure import erase_ids
from rosterlake.table import loads
from rosterlake.table.mirror import refresh_mirror
from tests.support import list_parquet_files, collect_rows, updates, versions


def read_mirror_rows(mirror_dir):
    rows = pq.read_table(mirror_dir).to_pylist()
    return sorted((row["id"], row["city"], row["run_no"]) for row in rows)


def test_erasure_in_new_process_reports_undeletable_files_without_restoring_deleted_rows(
    spark, table, new_process
):
    loads.import_versions(table, versions(spark, {"id": "stayed"}, {"id": "moved"}))
    loads.upsert_updates_globally(
        table, updates(spark, {"id": "moved", "city": "Next"})
    )
    table.compact()
    files_before = list_parquet_files(table.folder)
    new_process()
    report = erase_ids(table, updates(spark, {"id": "stayed"}))
    assert collect_rows(table.snapshot().realtime(), "id", "city") == [
        ("moved", "Next")
    ]
    assert list_parquet_files(table.folder) == files_before
    unreported_files = [
        path for path in files_before if not path.startswith(tuple(report.left))
    ]
    assert [Path(path).parent.name for path in unreported_files] == ["city=Next"]


def test_mirror_replaces_only_changed_partitions_after_interrupted_refresh(
    spark, table, tmp_path, new_process, monkeypatch
):
    def fail_move(*args):
        raise OSError("stopped halfway")

    mirror_dir = str(tmp_path / "mirror")
    cities = ["", "001", "x" * 300, "Emptied"]
    loads.import_versions(
        table, versions(spark, *({"id": city[:1], "city": city} for city in cities))
    )
    assert refresh_mirror(table, mirror_dir) == 1
    initial_files = list_parquet_files(mirror_dir)
    loads.upsert_updates(
        table, updates(spark, *({"id": "n", "city": city} for city in cities[::2]))
    )
    erase_ids(table, updates(spark, {"id": "E"}))
    new_process()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "move_own", fail_move)
        refresh_mirror(table, mirror_dir)

    assert refresh_mirror(table, mirror_dir) == 2
    rewritten_rows = [
        (user_id, city, 2) for city in cities[::2] for user_id in (city[:1], "n")
    ]
    assert read_mirror_rows(mirror_dir) == sorted([("0", "001", 1), *rewritten_rows])
    refreshed_files = list_parquet_files(mirror_dir)
    assert len(initial_files.items() & refreshed_files.items()) == 1
    table.compact()
    assert (
        refresh_mirror(table, mirror_dir) is None
        and list_parquet_files(mirror_dir) == refreshed_files
    )
