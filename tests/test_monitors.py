"""Tests that monitoring streams give the same results regardless of batching or crashes."""

from functools import partial

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64
from rosterlake.queries import monitors
from rosterlake.sources.datasets import read_dataset
from rosterlake.streaming.arrivals import HourlyArrivals
from rosterlake.streaming.city_counts import CityCounts
from rosterlake.streaming.hot_ids import HotIds
from rosterlake.streaming.progress import IngestProgress
from rosterlake.streaming.quarantine import MessageRouter
from rosterlake.streaming.replay import replay
from rosterlake.streaming.resent import MessageDeduplicator
from tests.support import to_multiset, messages, record, collect_rows

MONITORS = {
    HourlyArrivals: ("user_log", HourlyArrivals.read, monitors.HOURLY_ARRIVALS_SQL),
    CityCounts: ("user_versions", CityCounts.read, monitors.CITY_COUNTS_SQL),
    IngestProgress: (
        "user_log",
        IngestProgress.write_report,
        monitors.INTERVAL_PROGRESS_SQL,
    ),
    MessageDeduplicator: (
        "user_log",
        MessageDeduplicator.read,
        monitors.DEDUPLICATED_MESSAGES_SQL,
    ),
}


def make_shuffled_batches(df, num_batches):
    """Split rows into batches by full-row hash, ignoring time order and key grouping."""
    batch_no = pmod(xxhash64(*df.columns), lit(num_batches))
    return [df.filter(batch_no == i) for i in range(num_batches)]


def run_monitor(monitor_cls, spark, base_dir, batches):
    monitor = monitor_cls(spark, f"{base_dir}/output")
    replay(
        batches,
        f"{base_dir}/inbox",
        partial(monitor.start, checkpoint=f"{base_dir}/checkpoint"),
    )
    return monitor


def select_all_after_three_commits(upkeep, head):
    return head.pending_partitions() if len(head.changes) == 3 else set()


def test_each_message_is_routed_exactly_once(spark, awkward_dir, tmp_path):
    log_df = read_dataset(spark, awkward_dir, "user_log")
    batches = make_shuffled_batches(log_df, 3)
    run_monitor(MessageRouter, spark, tmp_path, batches[:2])
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for file_name in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / file_name).unlink()
    router = run_monitor(MessageRouter, spark, tmp_path, batches[2:])
    assert to_multiset(
        collect_rows(router.passed().union(router.quarantined().drop("reason")))
    ) == to_multiset(collect_rows(log_df))


def test_detects_hot_ids_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_long_tail(prefix):
        return [record(f"{prefix}-{i}") for i in range(9_000)]

    repeated = [record("steady")] * 95 + [record("lukewarm")] * 45
    batches = [
        make_long_tail("a") + repeated + [record("")] * 2_000,
        make_long_tail("b") + repeated,
        repeated + make_long_tail("c"),
    ]
    batches[2] += [record("steady")] * 15
    run_monitor(
        HotIds, spark, tmp_path, [messages(spark, payloads) for payloads in batches[:2]]
    )
    hot_id_rows = (
        run_monitor(HotIds, spark, tmp_path, [messages(spark, batches[2])])
        .read()
        .collect()
    )
    total = sum(map(len, batches))
    exact_counts = {"": 2_000, "steady": 300}
    assert {(row.id, row.total_messages) for row in hot_id_rows} == {
        (user_id, total) for user_id in exact_counts
    }
    assert all(
        abs(row.message_estimate - exact_counts[row.id]) <= total / 200
        for row in hot_id_rows
    )
