"""Edge-case tests that compare report queries with hand-computed results."""

import pytest

from rosterlake.queries import analyst, history, listing, log
from rosterlake.sources.datasets import DATASETS
from tests.support import at, to_multiset, collect_rows, write_datasets


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query, *columns, **datasets):
        data_dir = write_datasets(tmp_path, dict.fromkeys(DATASETS, []) | datasets)
        return to_multiset(collect_rows(query(spark, data_dir), *columns))

    return run_query


def sent(*rows):
    return [dict(zip(("log_partition", "log_offset", "log_time"), row)) for row in rows]


def stored(*rows):
    """Build user version records, assigning version IDs starting at 1.

    Each input row is ``(id, commit_id, ingestion_time[, city[, email]])``.
    """
    columns = "id", "commit_id", "ingestion_time", "city", "email"
    default_place = {"country": "K", "state": "S", "city": "A"}
    return [
        {"version_id": n, **default_place, **dict(zip(columns, row))}
        for n, row in enumerate(rows, 1)
    ]


def commits(*rows):
    columns = "commit_id", "commit_kind", "outcome", "finished_at", "run_id"
    return [
        {"run_id": 1, "started_at": at(), **dict(zip(columns, row))} for row in rows
    ]


def make_file_listing(*rows):
    """Build a file listing from ``(group_id, file_kind, commit_id)`` tuples.

    File n has a size of n bytes and a modification time on day n.
    """
    columns = "group_id", "file_kind", "commit_id"
    return [
        {"file_id": n, "partition_path": "p", "size_bytes": n, "modified_at": at(n)}
        | dict(zip(columns, row))
        for n, row in enumerate(rows, 1)
    ]


FILE_COMMITS = commits(
    *((commit_id, "delta", "completed") for commit_id in range(1, 7)),
    (7, "compaction", "failed"),
    (8, "compaction", "inflight"),
)
TIMED_COMMITS = commits(
    (1, "delta", "completed", at(8)),
    (2, "delta", "completed", at(8, microseconds=1)),
    (3, "delta", "completed", at(12)),
    (4, "delta", "completed", at(13)),
    (5, "delta", "failed", at(2)),
    (6, "delta", "completed", None),
)
TIMED_VERSIONS = stored(
    ("edited", 1, at(5)),
    ("late", 1, at(5)),
    ("edited", 2, at(6)),
    ("late", 2, at(4)),
    ("edited", 3, at(6)),
    ("new", 3, at(1)),
    ("new", 4, at(13)),
    *(("unseen", commit_id, at(1)) for commit_id in (4, 5, 6, 99)),
)


def test_offset_gaps_are_detected_per_log_partition(result_of):
    large_offset = 2**40
    rows = sent(
        (0, 5, at(1)),
        (0, 6, at(3)),
        (0, 8, at(2)),
        (0, large_offset, at(4)),
        (1, 7, at(1)),
    )
    assert result_of(log.log_offset_gaps, user_log=rows) == to_multiset(
        [
            (0, 7, 7, 1, at(3), at(2)),
            (0, 9, large_offset - 1, large_offset - 9, at(2), at(4)),
        ]
    )


def test_lateness_is_floored_and_band_upper_bounds_are_inclusive(result_of):
    delays_ms = [0, 0.999, 1, 10_000.999, 10_001, 600_000, 3_600_000, 3_600_001, -5]
    rows = [(0, offset, at(2, milliseconds=-ms)) for offset, ms in enumerate(delays_ms)]
    assert result_of(
        log.log_lateness_report, user_log=sent(*rows, (1, 9, at(1)))
    ) == to_multiset(
        [
            (0, "on_time", 3, 0),
            (0, "within_10s", 2, 10_000),
            (0, "within_10m", 2, 600_000),
            (0, "within_1h", 1, 3_600_000),
            (0, "later", 1, 3_600_001),
            (1, "on_time", 1, 0),
        ]
    )


def test_files_older_than_second_latest_committed_base_are_obsolete(result_of):
    compacted_group = [(1, "base", 1), (1, "delta", 2), (1, "base", 3), (1, "delta", 4)]
    compacted_group += [(1, "base", 5), (1, "base", 5), (1, "base", 7), (1, "base", 8)]
    other_files = [
        (2, "delta", 1),
        (2, "base", 3),
        (2, "base", 3),
        (None, "other", 7),
        (1, "delta", 0),
    ]
    datasets = {
        "table_files": make_file_listing(*compacted_group, *other_files),
        "table_commits": FILE_COMMITS,
    }
    assert result_of(
        listing.list_obsolete_files, "file_id", "reason", **datasets
    ) == to_multiset(
        [
            (1, "superseded"),
            (2, "superseded"),
            (7, "failed_write"),
            (12, "failed_write"),
        ]
    )


def test_file_group_needs_compaction_after_two_pending_commits(result_of):
    due_group = [
        (1, "delta", 1),
        (1, "base", 2),
        (1, "delta", 3),
        (1, "delta", 4),
        (1, "base", 7),
    ]
    other_files = [
        (2, "delta", 5),
        (2, "delta", 5),
        (2, "delta", 8),
        (None, "delta", 6),
    ]
    datasets = {
        "table_files": make_file_listing(*due_group, *other_files),
        "table_commits": FILE_COMMITS,
    }
    expected = ("p", 2, 1, 4, 3 + 4 + 6 + 7, at(3))
    assert result_of(listing.compaction_backlog, **datasets) == to_multiset([expected])


def test_history_interval_starts_at_each_change_including_reverts(result_of):
    emails = [(1, None), (2, "overruled"), (2, None), (4, None), (3, "")]
    rows = stored(*(("u", 1, at(day), "A", email) for day, email in emails))
    columns = "interval_no", "version_id", "email", "valid_from", "valid_to"
    assert result_of(
        history.user_history_intervals, *columns, user_versions=rows
    ) == to_multiset(
        [
            (1, 1, None, at(1), at(3)),
            (2, 5, "", at(3), at(4)),
            (3, 4, None, at(4), None),
        ]
    )


def test_move_flows_are_directional_and_count_repeated_moves(result_of):
    repeated_moves = [
        ("u", 1, at(day), city) for day, city in enumerate(["A", "", "", "A", ""], 1)
    ]
    rows = stored(
        *repeated_moves, ("v", 1, at(2), "A"), ("v", 1, at(2), ""), ("U", 1, at(9), "B")
    )
    assert result_of(history.city_move_flows, user_versions=rows) == to_multiset(
        [("K/S/A", "K/S/", 3, 2, at(5)), ("K/S/", "K/S/A", 1, 1, at(4))]
    )


def test_view_staleness_compares_versions_not_content(result_of):
    compacted = [(user_id, 1, at(5)) for user_id in ("tied", "behind", "late")]
    pending = [
        ("tied", 3, at(5)),
        ("behind", 3, at(5, seconds=1.9)),
        ("late", 3, at(4)),
    ]
    datasets = {
        "user_versions": stored(*compacted, *pending, ("new", 3, at(1))),
        "table_commits": commits(
            (2, "compaction", "completed"), (4, "compaction", "failed")
        ),
    }
    columns = "id", "problem", "rt_version_id", "ro_version_id", "behind_seconds"
    assert result_of(history.view_staleness, *columns, **datasets) == to_multiset(
        [
            ("tied", "outdated", 4, 1, 0),
            ("behind", "outdated", 5, 2, 1),
            ("new", "missing", 7, None, None),
        ]
    )


def test_time_travel_uses_commit_completion_time(result_of):
    datasets = {"user_versions": TIMED_VERSIONS, "table_commits": TIMED_COMMITS}
    actual = result_of(history.table_as_of, "id", "commit_id", **datasets)
    assert actual == to_multiset([("edited", 1), ("late", 1)])


def test_incremental_query_returns_net_changes(result_of):
    datasets = {"user_versions": TIMED_VERSIONS, "table_commits": TIMED_COMMITS}
    columns = "id", "change_kind", "version_id", "old_version_id"
    actual = result_of(history.incremental_changes, *columns, **datasets)
    assert actual == to_multiset(
        [("edited", "update", 5, 1), ("new", "insert", 6, None)]
    )


def test_running_totals_exclude_failed_commits_and_reset_per_run(result_of):
    commit_cities = {1: "A", 2: "AAB", 3: "A", 5: "A", 9: "A"}
    datasets = {
        "user_versions": stored(
            *(("u", n, at(), city) for n in commit_cities for city in commit_cities[n])
        ),
        "table_commits": commits(
            (1, "delta", "failed"),
            (2, "delta", "completed"),
            (3, "compaction", "completed"),
            (4, "delta", "completed", None, 2),
            (5, "delta", "completed", None, 2),
        ),
    }
    columns = "commit_id", "row_count", "partition_count", "run_total", "overall_total"
    assert result_of(
        history.commit_running_totals, *columns, **datasets
    ) == to_multiset(
        [(1, 1, 1, 0, 0), (2, 3, 2, 3, 3), (4, 0, 0, 0, 3), (5, 1, 1, 1, 4)]
    )


def test_rollup_counts_distinct_users_across_cities(result_of):
    rows = stored(
        ("u", 1, at(1)), ("u", 1, at(2)), ("u", 1, at(3), ""), ("v", 1, at(1), "")
    )
    assert result_of(analyst.sql_user_rollup, user_versions=rows) == to_multiset(
        [
            ("city", "K", "S", "A", 1, 1, at(2)),
            ("city", "K", "S", "", 2, 2, at(3)),
            ("state", "K", "S", "*", 3, 2, at(3)),
            ("country", "K", "*", "*", 3, 2, at(3)),
            ("all", "*", "*", "*", 3, 2, at(3)),
        ]
    )
