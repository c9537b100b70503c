"""Tests for generating, reading and publishing JSON Lines files. Malformed lines are synthetic."""

import gzip
import re
from datetime import date
from pathlib import Path

import pytest

from rosterlake.producer import generate
from rosterlake.producer.publish import publish_lines
from rosterlake.producer.vocabulary import load_default_cities, load_default_words
from rosterlake.schemas import LINE_SCHEMA, LOG_SCHEMA, MESSAGE_ORDER
from rosterlake.session import default_setting
from rosterlake.sources.datasets import read_dataset
from rosterlake.sources.lines import read_lines, read_records
from rosterlake.sources.log import FolderLog, KafkaLog, from_kafka_columns, open_log
from tests.support import at, to_multiset, make_df, collect_rows


@pytest.fixture(scope="module")
def vocabulary(spark, sample_dir):
    return {
        "cities": read_dataset(spark, sample_dir, "city_states"),
        "words": read_dataset(spark, sample_dir, "locale_words"),
        "today": date(2025, 3, 15),
    }


def make_lines_df(spark, **lines_by_file):
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, LINE_SCHEMA)


def test_seeded_generation_is_deterministic_regardless_of_partitioning(
    vocabulary, monkeypatch
):
    users = to_multiset(collect_rows(generate.generate_users(300, 1, **vocabulary)))
    monkeypatch.setattr(generate, "_RECORDS_PER_TASK", 7)
    repartitioned_vocab = vocabulary | {"words": vocabulary["words"].repartition(3)}
    assert (
        to_multiset(
            collect_rows(generate.generate_users(300, 1, **repartitioned_vocab))
        )
        == users
    )
    assert (
        not to_multiset(collect_rows(generate.generate_users(300, 2, **vocabulary)))
        & users
    )


def test_phones_and_zipcodes_match_country_formats(spark):
    lookup_dfs = load_default_cities(spark), load_default_words(spark)
    users = generate.generate_users(400, 1, *lookup_dfs, date(2025, 3, 15)).collect()
    patterns = {
        "India": r"(\+91 9\d{4} \d{5}|08\d{9}) [3-7]\d{5}",
        "USA": r"(\(2\d\d\) |\+1-3\d\d-)555-01\d\d \d{5}",
    }
    assert all(
        re.fullmatch(patterns[user.country], f"{user.phone} {user.zipcode}")
        for user in users
    )
    assert len({user.zipcode for user in users}) > 390


@pytest.mark.parametrize("count", [0, -1, 2.5, "3", True])
def test_count_must_be_positive_integer(vocabulary, count):
    with pytest.raises(ValueError, match="positive integer"):
        generate.generate_users(count, 1, **vocabulary)


def test_generate_files_overwrites_previous_output(spark, vocabulary, tmp_path):
    generate.generate_files(50, 1, str(tmp_path), **vocabulary)
    output_dir = generate.generate_files(
        40, 2, str(tmp_path), **vocabulary, records_per_file=2
    )
    assert read_records(spark, str(tmp_path)).count() == 40
    assert (
        max(
            path.read_bytes().count(b"\n") for path in Path(output_dir).glob("output-*")
        )
        == 2
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = ["" if line_no % 50 == 0 else f"é {line_no}" for line_no in range(1, 3_000)]
    (tmp_path / "large.jsonl").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "small.jsonl.gz").write_bytes(gzip.compress(b"a\r\nb\r\n"))
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        rows = collect_rows(read_lines(spark, str(tmp_path)))
    expected = [
        ("large.jsonl", line_no, text) for line_no, text in enumerate(lines, start=1)
    ]
    expected += [("small.jsonl.gz", 1, "a"), ("small.jsonl.gz", 2, "b")]
    assert sorted((Path(path).name, *rest) for path, *rest in rows) == expected


def test_publish_appends_in_order_and_reports_malformed_files(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"), "people")
    payloads = [str(i) for i in range(100)]
    first_result = publish_lines(
        make_lines_df(spark, b=[*payloads[40:70], "{oops", "1"], a=payloads[:40]), log
    )
    second_result = publish_lines(make_lines_df(spark, a=payloads[70:]), log)
    assert (first_result.messages_sent, second_result.messages_sent) == (70, 30)
    assert (
        collect_rows(first_result.stopped_files) == [("b", 31, "{oops")]
        and second_result.stopped_files.isEmpty()
    )

    messages = log.read().orderBy(*MESSAGE_ORDER).collect()
    assert [message.msg_value.decode() for message in messages] == payloads
    assert {(message.topic, message.msg_key) for message in messages} == {
        ("people", None)
    }
    for partition in {message.log_partition for message in messages}:
        offsets = [
            message.log_offset
            for message in messages
            if message.log_partition == partition
        ]
        assert offsets == list(range(len(offsets)))


def test_kafka_url_builds_reader_options_that_tolerate_data_loss(spark):
    log = open_log(spark, "kafka://broker.example:9092", "people")
    assert log == KafkaLog(spark, "broker.example:9092", "people")
    assert log.reader_options("latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "people",
        "failOnDataLoss": "false",
        "startingOffsets": "latest",
    }
    assert log.reader_options(at())["startingTimestamp"] == "1740787200000"


def test_kafka_sizing_options_use_all_cores_and_limit_batch_size(spark):
    log = KafkaLog(spark, "broker.example:9092")
    cores = spark.sparkContext.defaultParallelism
    stream_options = log.sizing_options(streaming=True)
    assert stream_options["minPartitions"] == cores
    assert (
        stream_options["maxOffsetsPerTrigger"]
        == cores * stream_options["maxRecordsPerPartition"]
    )
    assert "maxOffsetsPerTrigger" not in log.sizing_options(streaming=False)


def test_kafka_columns_map_to_log_schema(spark):
    kafka_df = spark.sql(
        """SELECT X'00' AS key, X'01' AS value, 't' AS topic, 2 AS partition, 3L AS offset,
                  now() AS timestamp, 0 AS timestampType"""
    )
    assert from_kafka_columns(kafka_df).schema.toNullable() == LOG_SCHEMA
