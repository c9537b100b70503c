"""Tests for streaming ingestion: micro-batches, restarts, failures and starting offsets."""

import threading
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from rosterlake.maintenance.compaction import INFREQUENT_POLICY
from rosterlake.reports.batches import summarize_batch_outcomes
from rosterlake.sources.datasets import append_segment
from rosterlake.sources.log import FolderLog
from rosterlake.streaming.ingest import ingest_available_now, start_ingest
from rosterlake.streaming.offsets import compute_consumer_lag, replay_skipped_batches
from rosterlake.streaming.replay import replay
from tests.support import at, messages, list_parquet_files, record, collect_rows


@pytest.fixture
def play(spark, table, tmp_path):
    """Ingest lists of payloads as micro-batches; later calls resume from the same checkpoint."""
    next_offset = 0

    def ingest_batches(*payloads_by_batch, **options):
        nonlocal next_offset
        batches = []
        for payloads in payloads_by_batch:
            batches.append(messages(spark, payloads, next_offset))
            next_offset += len(payloads)
        ingest = partial(
            start_ingest, table=table, checkpoint=f"{tmp_path}/checkpoint", **options
        )
        replay(batches, f"{tmp_path}/log", ingest)

    return ingest_batches


def stored_ids(table):
    return sorted(row[0] for row in collect_rows(table.snapshot().realtime(), "id"))


def history(table, *columns):
    return collect_rows(table.journal.history().orderBy("commit_no"), *columns)


def fail_once(table, monkeypatch, batch_no, exc_type=OSError):
    """Make one batch fail after its files are written but before they are committed."""
    original_append = table.journal.append

    def failing_append(commit):
        if commit.batch_no != batch_no:
            return original_append(commit)
        monkeypatch.undo()
        raise exc_type("disk full")

    monkeypatch.setattr(table.journal, "append", failing_append)


def test_batches_are_timestamped_reported_and_compacted_every_second_commit(
    spark, table, play
):
    commits = []
    first_batch = [record("1"), record("2", city="Other"), "oops"]
    play(
        first_batch, [], [None], [record("3")], [record("4")], on_commit=commits.append
    )
    assert history(table, "commit_kind", "batch_no", "rows_in", "running_total") == [
        ("delta", 0, 3, 3),
        ("quarantine", 2, 1, 4),
        ("delta", 3, 1, 5),
        ("compaction", None, 0, 5),
        ("delta", 4, 1, 6),
    ]
    assert [commit.partitions_written for commit in commits] == [2, 0, 1, 1]
    ingestion_times = dict(
        collect_rows(table.snapshot().realtime(), "id", "ingestion_time")
    )
    assert (
        ingestion_times["1"]
        == ingestion_times["2"]
        < ingestion_times["3"]
        < ingestion_times["4"]
    )
    assert table.snapshot().read_optimized().count() == 3
    quarantined = set(
        collect_rows(table.quarantined(), "log_offset", "msg_value", "reason")
    )
    assert quarantined == {(2, b"oops", "not_object"), (3, None, "null_value")}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_global_key_moves_users_across_partitions_and_counts_all_messages(table, play):
    first_batch = [
        record("1", city="A"),
        record("1", city="B"),
        record("2", city="A"),
        "oops",
    ]
    play(first_batch, [record("1", city="C")], [record("2", city="A")], global_key=True)
    assert sorted(collect_rows(table.snapshot().realtime(), "id", "city")) == [
        ("1", "C"),
        ("2", "A"),
    ]
    assert table.journal.head().running_total == 6


def test_long_running_stream_removes_obsolete_files(table, play):
    play(*([record(str(i))] for i in range(10)))
    assert len(stored_ids(table)) == 10
    # Two retained base versions and the latest, plus the two change files compacted into it.
    assert len(list_parquet_files(table.folder)) == 5


def test_failed_write_stops_stream_and_is_retried_on_restart(table, play, monkeypatch):
    fail_once(table, monkeypatch, batch_no=1)
    with pytest.raises(StreamingQueryException, match="disk full"):
        play([record("1")], [record("2")])
    assert stored_ids(table) == ["1"]
    play([record("3")])
    assert (
        stored_ids(table) == ["1", "2", "3"] and table.journal.head().running_total == 3
    )


def test_skipped_batch_is_recorded_and_not_retried_on_restart(table, play, monkeypatch):
    fail_once(table, monkeypatch, batch_no=1)
    options = {"on_failure": "skip", "upkeep": INFREQUENT_POLICY}
    play([record("1")], [record("2"), "oops"], **options)
    play([record("1"), record("3")], **options)
    assert stored_ids(table) == ["1", "3"] and table.quarantined().isEmpty()
    assert history(table, "error") == [(None,), ("OSError: disk full",), (None,)]
    assert sorted(collect_rows(summarize_batch_outcomes(table))) == [
        (0, "completed", 1, 1, 1),
        (1, "failed", 2, 1, 1),
        (2, "completed", 2, 3, 2),
    ]


def test_skipped_batch_offsets_are_replayed_exactly_once(
    spark, table, monkeypatch, tmp_path
):
    def make_batch(offset0, offset1):
        """Build a batch with one message each in log partitions 0 and 1 at the given offsets."""
        partition1_df = messages(spark, [record(f"b{offset1}")], offset1)
        partition1_df = partition1_df.withColumn(
            "log_partition", col("log_partition") + 1
        )
        return messages(
            spark, ["oops" if offset0 == 1 else record(f"a{offset0}")], offset0
        ).union(partition1_df)

    fail_once(table, monkeypatch, batch_no=1)
    log = FolderLog(spark, f"{tmp_path}/log")
    ingest = partial(
        start_ingest, table=table, checkpoint=f"{tmp_path}/c", on_failure="skip"
    )
    replay([make_batch(0, 3), make_batch(1, 5), make_batch(2, 6)], log.path, ingest)
    assert stored_ids(table) == ["a0", "a2", "b3", "b6"]

    [commit] = replay_skipped_batches(log, table)
    assert (commit.batch_no, commit.rows_in, commit.running_total) == (1, 2, 6)
    assert replay_skipped_batches(log, table) == [] and table.journal.head() == commit
    assert (
        stored_ids(table) == ["a0", "a2", "b3", "b5", "b6"]
        and table.quarantined().count() == 1
    )


def test_consumer_lag_is_measured_from_committed_offsets(spark, table, play, tmp_path):
    play([record("1"), "oops"])
    log = FolderLog(spark, f"{tmp_path}/log")
    append_segment(messages(spark, ["four", None], 7), log.path)
    append_segment(messages(spark, [None]).replace(0, 1, "log_partition"), log.path)
    assert sorted(collect_rows(compute_consumer_lag(log, table))) == [
        (0, 1, 8, 2, 2, 4, at(seconds=7)),
        (1, None, 0, 0, 1, 0, at()),
    ]


def test_replaying_committed_batch_is_idempotent(table, play):
    def crash(commit):
        raise RuntimeError("crash before the checkpoint")

    with pytest.raises(StreamingQueryException, match="crash before"):
        play([record("1"), "oops"], on_commit=crash)
    play([record("2")])
    assert history(table, "batch_no", "running_total") == [(0, 2), (1, 3), (None, 3)]
    assert table.quarantined().count() == 1


def test_stopping_stream_does_not_skip_in_flight_batch(
    spark, table, tmp_path, monkeypatch
):
    log = FolderLog(spark, f"{tmp_path}/log")
    checkpoint = f"{tmp_path}/checkpoint"
    append_segment(messages(spark, [record("1")]), log.path)
    is_writing = threading.Event()

    def cancelled_write(*args, **kwargs):
        is_writing.set()
        time.sleep(2)
        raise OSError("cancelled")

    monkeypatch.setattr(table, "upsert", cancelled_write)
    query = start_ingest(log.stream(checkpoint), table, checkpoint, on_failure="skip")
    assert is_writing.wait(60)
    query.stop()
    monkeypatch.undo()
    ingest_available_now(log.stream(checkpoint), table, checkpoint)
    assert stored_ids(table) == ["1"] and history(table, "outcome") == [("completed",)]


def test_latest_starting_offset_applies_only_to_first_run(spark, table, tmp_path):
    log = FolderLog(spark, f"{tmp_path}/log")
    checkpoint = f"{tmp_path}/checkpoint"
    for offset, expected in enumerate([[], ["1"], ["1", "2"]]):
        append_segment(messages(spark, [record(str(offset))], offset), log.path)
        ingest_available_now(log.stream(checkpoint, "latest"), table, checkpoint)
        assert stored_ids(table) == expected


def test_rejects_unknown_failure_policy(spark, table):
    with pytest.raises(ValueError, match="on_failure"):
        start_ingest(messages(spark, []), table, "unused", on_failure="ignore")
