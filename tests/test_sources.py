"""Tests for streaming file discovery, missing-file handling and log topic isolation."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from rosterlake.schemas import LOG_SCHEMA
from rosterlake.sources.datasets import append_segment, stream_files
from rosterlake.sources.log import FolderLog
from rosterlake.streaming.batches import AVAILABLE_NOW, start_foreach_batch
from tests.support import messages, list_parquet_files, collect_rows

THIRTY_DAYS = 30 * 86_400


def collect_stream_values(stream_df, checkpoint, before_batch=lambda: None):
    values = []

    def collect_batch(batch_df, batch):
        before_batch()
        values.extend(
            value.decode() for (value,) in collect_rows(batch_df, "msg_value")
        )

    start_foreach_batch(
        stream_df, collect_batch, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return values


def test_segment_with_old_mtime_is_read_after_restart(spark, tmp_path):
    log = FolderLog(spark, f"{tmp_path}/log")
    checkpoint = f"{tmp_path}/checkpoint"
    append_segment(messages(spark, ["recent"]), log.path)
    assert collect_stream_values(log.stream(checkpoint), checkpoint) == ["recent"]
    processed_files = list_parquet_files(log.path)
    append_segment(messages(spark, ["restored"], 1), log.path)
    for path in list_parquet_files(log.path).keys() - processed_files.keys():
        os.utime(path, (time.time() - THIRTY_DAYS,) * 2)
    assert collect_stream_values(log.stream(checkpoint), checkpoint) == ["restored"]


def test_only_log_stream_ignores_missing_files(spark, tmp_path):
    folder = f"{tmp_path}/log"

    def delete_files():
        for path in list_parquet_files(folder):
            os.remove(path)

    append_segment(messages(spark, ["lost"]), folder)
    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        collect_stream_values(
            stream_files(spark, LOG_SCHEMA, folder), f"{tmp_path}/files", delete_files
        )
    append_segment(messages(spark, ["expired"]), folder)
    log_df = FolderLog(spark, folder).stream(f"{tmp_path}/consumer")
    assert collect_stream_values(log_df, f"{tmp_path}/consumer", delete_files) == []


def test_topics_sharing_a_folder_are_isolated(spark, tmp_path):
    logs = {topic: FolderLog(spark, f"{tmp_path}/log", topic) for topic in ("a", "b")}
    for topic, log in logs.items():
        log.append(messages(spark, [topic]), ["log_offset"])
    for topic, log in logs.items():
        assert collect_rows(log.read(), "msg_value", "log_offset") == [
            (topic.encode(), 0)
        ]
        assert collect_stream_values(
            log.stream(f"{tmp_path}/{topic}"), f"{tmp_path}/{topic}"
        ) == [topic]
    assert FolderLog(spark, f"{tmp_path}/log").read().count() == 2
