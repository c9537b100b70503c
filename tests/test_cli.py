"""End-to-end CLI tests, from synthetic user generation to table maintenance and queries."""

import shlex

import pytest

from rosterlake import cli
from rosterlake.queries import incoming
from rosterlake.queries import log as log_queries
from rosterlake.schemas import DETAIL_FIELDS
from rosterlake.sources.datasets import dataset_path
from rosterlake.sources.lines import read_records
from rosterlake.sources.outputs import read_output
from rosterlake.streaming.hot_ids import HotIds
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_parquet_files,
    collect_rows,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        cli.run(spark, cli.build_parser().parse_args(shlex.split(command_line)))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def generated(run, awkward_dir, tmp_path):
    cities_path, words_path = (
        dataset_path(awkward_dir, name) for name in ("city_states", "locale_words")
    )
    run(
        f"generate --count 60 --output {tmp_path}/files --cities {cities_path} --words {words_path}"
    )
    return f"{tmp_path}/files"


def test_generated_records_round_trip_through_log_sql_and_export(
    spark, run, generated, tmp_path
):
    log_arg = f"--log {tmp_path}/log"
    table_arg = f"--table {tmp_path}/users"
    stream_args = "--trigger available-now --start earliest"
    assert "good_count" in run(f"validate --input {generated}")
    assert "60 messages sent, 0 files stopped" in run(
        f"publish --input {generated} {log_arg}"
    )
    assert "running_total=60" in run(
        f"ingest {log_arg} {table_arg} --checkpoint {tmp_path}/c1 {stream_args}"
    )
    run(
        f"watch hot-ids {log_arg} --output {tmp_path}/hot --checkpoint {tmp_path}/c2 {stream_args}"
    )
    assert HotIds(spark, f"{tmp_path}/hot").read().count() == 60

    assert "pending_bytes" in run(f"lag {log_arg} {table_arg}")
    assert "nothing to do" in run(f"replay {log_arg} {table_arg}")

    assert "users_ro" in run(f"sql 'SHOW TABLES' {table_arg}")
    assert "|60 " in run(f"sql 'SELECT count(*) FROM users_rt' {table_arg}")
    assert "|0 " in run(f"sql 'SELECT count(*) FROM users_ro' {table_arg}")
    assert "|0 " in run(
        f"sql 'SELECT count(*) FROM users' {table_arg} --as-of 2020-01-01"
    )
    assert "compaction" in run(f"compact {table_arg}") and "compaction" in run(
        f"history {table_arg}"
    )
    assert "-delta-" in run(f"clean {table_arg}")
    run(f"sql 'SELECT id FROM users_ro' {table_arg} --output {tmp_path}/ids")
    assert read_output(spark, f"{tmp_path}/ids").count() == 60
    state_query = shlex.quote("SELECT * FROM users WHERE state = 'Far_West'")
    assert "reads 1 of 4 files" in run(f"explain {state_query} {table_arg}")

    partition_args = "--country Ostrevia --state Far_West --city Korvassa"
    run(f"snapshot {table_arg} {partition_args} --output {tmp_path}/snapshot")
    run(f"export {table_arg} --output {tmp_path}/export")
    generated_df = read_records(spark, generated)
    exported_df = read_records(spark, f"{tmp_path}/export")
    passthrough_columns = ("id", *DETAIL_FIELDS)
    assert to_multiset(collect_rows(exported_df, *passthrough_columns)) == to_multiset(
        collect_rows(generated_df, *passthrough_columns)
    )
    snapshot_ids = collect_rows(read_output(spark, f"{tmp_path}/snapshot"), "id")
    assert to_multiset(snapshot_ids) == to_multiset(
        collect_rows(generated_df.filter("country = 'Ostrevia'"), "id")
    )


def test_batch_loads_and_maintenance(run, generated, awkward_dir, tmp_path):
    table_arg = f"--table {tmp_path}/users"
    assert "rows_written=60" in run(f"bulk-load --input {generated} {table_arg}")
    assert "delta" in run(
        f"backfill --log {dataset_path(awkward_dir, 'user_log')} {table_arg}"
    )
    assert "delta" in run(
        f"upsert --updates {dataset_path(awkward_dir, 'user_updates')} {table_arg}"
    )
    assert "null_value" in run(f"--show 100 quarantined {table_arg}")
    assert "Tamberel" in run(
        f"repair {table_arg} --cities {dataset_path(awkward_dir, 'city_states')}"
    )
    assert "largest_file_bytes" in run(f"resize {table_arg}")
    for command in (
        "index",
        "bucket",
        "zorder",
        "cluster --slices 4 --columns dob zipcode",
    ):
        output_dir = tmp_path / command.split()[0]
        run(f"{command} {table_arg} --output {output_dir}")
        assert list_parquet_files(output_dir)


def test_migrated_table_supports_partial_compaction_and_cross_partition_deduplication(
    run, awkward_dir, table
):
    versions_path, commits_path = (
        dataset_path(awkward_dir, name) for name in ("user_versions", "table_commits")
    )
    run(
        f"migrate --versions {versions_path} --commits {commits_path} --table {table.folder}"
    )
    assert "partitions_written=2" in run(
        f"compact --table {table.folder} --under Velmora Tamberel"
    )
    run(f"remove-moved --table {table.folder}")
    ids = collect_rows(table.snapshot().realtime(), "id")
    assert sorted(ids) == sorted(
        set(collect_rows(table.spark.read.parquet(versions_path), "id"))
    )


@pytest.mark.parametrize(
    ("command", "source", "dataset", "expected"),
    [
        ("report-log gaps", "--log", "user_log", log_queries.OFFSET_GAPS_SQL),
        ("report-log fields", "--log", "user_log", log_queries.FIELD_TYPES_SQL),
        (
            "report-updates quality",
            "--updates",
            "user_updates",
            incoming.FIELD_QUALITY_SQL,
        ),
    ],
    ids=["gaps", "fields", "quality"],
)
def test_saved_report_is_not_truncated_by_show_limit(
    spark, run, awkward_dir, tmp_path, command, source, dataset, expected
):
    run(
        f"--show 1 {command} {source} {dataset_path(awkward_dir, dataset)} --output {tmp_path}"
    )
    assert_matches_sql(read_output(spark, str(tmp_path)), awkward_dir, expected)


def test_audits_report_missing_records_until_backfilled(
    spark, run, generated, tmp_path
):
    log_arg = f"--log {tmp_path}/log"
    table_arg = f"--table {tmp_path}/users"

    def run_report(command):
        run(f"{command} --output {tmp_path}/findings")
        return read_output(spark, f"{tmp_path}/findings").collect()

    run(f"publish --input {generated} {log_arg}")
    publish_audit = run_report(f"audit-publish --input {generated} {log_arg}")
    assert sum(row.delivered_count for row in publish_audit) == 60
    run(f"backfill {log_arg} {table_arg} --first-offset 1")
    ingest_audit = run_report(f"audit-ingest {log_arg} {table_arg}")
    assert {(row.problem, row.log_offset) for row in ingest_audit} == {("missing", 0)}
    run(f"backfill {log_arg} {table_arg} --last-offset 0")
    assert run_report(f"audit-ingest {log_arg} {table_arg}") == []
    for report in ("skew", "ages"):
        assert (
            sum(
                row.row_count
                for row in run_report(f"report-table {report} {table_arg}")
            )
            == 60
        )
    assert len(run_report(f"report-table duplicates {table_arg}")) == 60
    assert {row.row_role for row in run_report(f"report-table places {table_arg}")} == {
        "check"
    }


def test_preview_reports_already_upserted_batch_as_unchanged(
    spark, run, awkward_dir, tmp_path
):
    upsert_args = f"--updates {dataset_path(awkward_dir, 'user_updates')} --table {tmp_path}/users"
    run(f"upsert {upsert_args}")
    run(f"preview-upsert keys {upsert_args} --output {tmp_path}/keys")
    assert set(collect_rows(read_output(spark, f"{tmp_path}/keys"), "change_kind")) == {
        ("unchanged",)
    }


def test_predefined_query_runs_by_name(run, awkward_dir):
    assert "first_missing" in run(f"query log_offset_gaps --data {awkward_dir}")


def test_query_parameters_are_listed_and_can_be_set(spark, run, awkward_dir, tmp_path):
    assert "incremental_changes(since, until): The net" in run("queries")
    io_args = f"--data {awkward_dir} --output {tmp_path}"
    run(f"query table_as_of {io_args} --set moment=2025-01-01")
    assert read_output(spark, str(tmp_path)).isEmpty()
    run(f"query partition_path_filter {io_args} --set paths=velmora/001/Korvassa,a/b/c")
    assert set(collect_rows(read_output(spark, str(tmp_path)), "state")) == {("001",)}
    with pytest.raises(ValueError, match="no parameter 'when'"):
        run(f"query table_as_of {io_args} --set when=2025-01-01")


def test_default_generated_users_can_be_indexed_searched_and_synced(
    spark, run, tmp_path
):
    table_arg = f"--table {tmp_path}/users"
    index_arg = f"--index {tmp_path}/index"
    run(f"generate --count 200 --output {tmp_path}/files")
    run(f"bulk-load --input {tmp_path}/files {table_arg}")
    run(f"index {table_arg} --output {tmp_path}/index")
    run(
        f"search {table_arg} {index_arg} --column firstname --low M --high N --output {tmp_path}/found"
    )
    matched_df = read_output(spark, f"{tmp_path}/found")
    assert set(collect_rows(matched_df, "firstname")) == {("Maya",), ("Meera",)}

    run(f"locate {index_arg} --ids {tmp_path}/found --output {tmp_path}/places")
    candidates = set(collect_rows(read_output(spark, f"{tmp_path}/places")))
    assert set(collect_rows(matched_df, "id", "country", "state", "city")) <= candidates
    spark.sql("CREATE DATABASE synced")
    assert "users_rt" in run(f"sync {table_arg} --database synced")
    assert spark.table("synced.users").count() == 200


@pytest.mark.parametrize(
    "monitor", ["quarantine", "progress", "resent", "arrivals", "hot-ids"]
)
def test_monitor_reports_no_findings_for_empty_log(run, tmp_path, monitor):
    path_args = f"--log {tmp_path}/log --output {tmp_path}/out --checkpoint {tmp_path}/checkpoint"
    stdout = run(f"watch {monitor} {path_args} --trigger available-now")
    assert stdout == run(f"findings {monitor} --folder {tmp_path}/out")
    assert sum(line.startswith("|") for line in stdout.splitlines()) == 1


def test_findings_command_reads_city_counts(run, awkward_dir, tmp_path):
    source_args = f"--versions {dataset_path(awkward_dir, 'user_versions')} --trigger available-now"
    run(
        f"watch-cities {source_args} --output {tmp_path}/out --checkpoint {tmp_path}/checkpoint"
    )
    assert "Korvassa" in run(f"findings cities --folder {tmp_path}/out")


def test_configured_table_supports_search_erase_and_mirror(
    spark, run, generated, tmp_path
):
    table_arg = f"--table {tmp_path}/users"
    run(f"configure {table_arg} --buckets 2 --index")
    run(f"bulk-load --input {generated} {table_arg}")
    run(
        f"search {table_arg} --column country --low O --high P --output {tmp_path}/found"
    )
    assert "removed" in run(f"erase {table_arg} --ids {tmp_path}/found")
    assert "run 1" in run(f"mirror {table_arg} --output {tmp_path}/mirror")
    matched_count, remaining_count = (
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("found", "mirror")
    )
    assert matched_count > 0 and matched_count + remaining_count == 60


def test_missing_table_raises_file_not_found(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(f"sql 'TABLE users' --table {tmp_path}/nothing")
