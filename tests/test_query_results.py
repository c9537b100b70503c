"""Tests that compare query results with reference SQL and check empty-input handling."""

import re

import pytest

from rosterlake.plans.pruning import get_formatted_plan
from rosterlake.queries import (
    discover_queries,
    analyst,
    drills,
    files,
    history,
    incoming,
    ingest,
    listing,
    log,
    maintenance,
    monitors,
    people,
    upserts,
    views,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    files.validate_user_files: files.LINE_KINDS_SQL,
    files.publish_user_files: files.PUBLISHED_RECORDS_SQL,
    files.files_to_user_table: files.PUBLISHED_USERS_SQL,
    files.bulk_load_user_files: files.LOADED_PARTITIONS_SQL,
    files.export_users_jsonl: files.EXPORTED_USERS_SQL,
    files.reconcile_files_with_log: files.FILE_DELIVERIES_SQL,
    log.decode_user_log: log.DECODED_MESSAGES_SQL,
    log.log_offset_gaps: log.OFFSET_GAPS_SQL,
    log.log_lateness_report: log.LATENESS_BANDS_SQL,
    log.schema_drift_report: log.FIELD_TYPES_SQL,
    log.find_lost_records: log.MISSING_OR_STALE_RECORDS_SQL,
    ingest.ingest_from_latest: ingest.USERS_AFTER_LATE_START_SQL,
    ingest.measure_consumer_lag: ingest.CONSUMER_LAG_SQL,
    ingest.ingest_with_inline_compaction: ingest.VIEWS_AFTER_DAILY_BATCHES_SQL,
    ingest.ingest_with_global_key: ingest.USERS_IN_LAST_PLACE_SQL,
    drills.ingest_resume_after_stop: drills.USERS_AFTER_RESTART_SQL,
    drills.ingest_skip_failed_batch: drills.BATCH_OUTCOMES_SQL,
    drills.replay_skipped_batch: drills.USERS_AFTER_REPLAY_SQL,
    drills.ingest_after_lost_checkpoint: drills.USERS_AFTER_TWO_RUNS_SQL,
    ingest.stream_upsert_late_rows: ingest.USERS_AFTER_LATE_ROWS_SQL,
    monitors.quarantine_bad_messages: monitors.QUARANTINED_MESSAGES_SQL,
    monitors.ingest_progress_report: monitors.INTERVAL_PROGRESS_SQL,
    monitors.stream_drop_resent_messages: monitors.DEDUPLICATED_MESSAGES_SQL,
    monitors.stream_hourly_arrivals: monitors.HOURLY_ARRIVALS_SQL,
    monitors.stream_maintain_city_counts: monitors.CITY_COUNTS_SQL,
    incoming.clean_user_places: incoming.CLEANED_PLACES_SQL,
    incoming.lookup_city_state: incoming.STATE_VALIDATION_SQL,
    incoming.place_name_collisions: incoming.COLLIDING_SPELLINGS_SQL,
    incoming.field_quality_report: incoming.FIELD_QUALITY_SQL,
    incoming.precombine_updates: incoming.DEDUPLICATED_UPDATES_SQL,
    incoming.classify_updates: incoming.CHANGE_KINDS_SQL,
    incoming.touched_partitions: incoming.AFFECTED_PARTITIONS_SQL,
    upserts.backfill_user_log: upserts.BACKFILLED_USERS_SQL,
    upserts.upsert_user_updates: upserts.UPSERTED_USERS_SQL,
    upserts.upsert_global_key: upserts.GLOBALLY_UPSERTED_USERS_SQL,
    upserts.remove_rows_left_by_moves: upserts.DEDUPLICATION_COUNTS_SQL,
    upserts.repair_unknown_states: upserts.REPAIRED_STATES_SQL,
    upserts.erase_users: upserts.REMAINING_VERSIONS_SQL,
    views.realtime_view: views.REALTIME_VIEW_SQL,
    views.read_optimized_view: views.READ_OPTIMIZED_VIEW_SQL,
    views.state_users: views.STATE_USERS_SQL,
    views.partition_path_filter: views.USERS_BY_PATH_SQL,
    views.recent_city_users: views.RECENT_IN_CITY_SQL,
    views.recent_users_per_partition: views.RECENT_PER_PARTITION_SQL,
    views.lookup_users_by_id: views.USERS_BY_ID_SQL,
    views.export_partition_snapshot: views.PARTITION_SNAPSHOT_SQL,
    views.mirror_table_as_plain_files: views.MIRRORED_USERS_SQL,
    analyst.register_user_views: analyst.VIEW_SIZES_SQL,
    analyst.publish_metastore_views: analyst.PUBLISHED_PLACES_SQL,
    analyst.run_adhoc_sql: analyst.STATE_BACKLOG_SQL,
    analyst.sql_user_rollup: analyst.PLACE_ROLLUP_SQL,
    analyst.sql_age_profile: analyst.AGE_PROFILE_SQL,
    history.commit_running_totals: history.COMMIT_TOTALS_SQL,
    history.table_as_of: history.USERS_AS_OF_START_SQL,
    history.incremental_changes: history.NET_CHANGES_SQL,
    history.user_history_intervals: history.HISTORY_INTERVALS_SQL,
    history.view_staleness: history.STALE_KEYS_SQL,
    history.stale_rows_after_moves: history.SUPERSEDED_LOCATION_ROWS_SQL,
    history.city_move_flows: history.MOVE_FLOWS_SQL,
    maintenance.compact_table: maintenance.COMPACTED_PARTITIONS_SQL,
    maintenance.clean_old_versions: maintenance.RETAINED_VERSIONS_SQL,
    maintenance.file_column_stats: maintenance.COLUMN_STATS_SQL,
    maintenance.skip_files_by_stats: maintenance.CANDIDATE_FILES_SQL,
    maintenance.search_users_by_name: maintenance.USERS_BY_NAME_SQL,
    listing.list_obsolete_files: listing.OBSOLETE_FILES_SQL,
    listing.compaction_backlog: listing.PENDING_CHANGES_SQL,
    listing.sync_catalog_partitions: listing.LISTED_PARTITIONS_SQL,
    people.partition_skew_report: people.PARTITION_SKEW_SQL,
}

# Expected row counts for queries that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "explain_partition_pruning": 1,
    "field_quality_report": 11,
    "register_user_views": 3,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL_BY_QUERY[query])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_formatted_plan(result_df)
    )


@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() - {"generate_user_files"})
)
def test_query_handles_empty_datasets(spark, empty_dir, name):
    result_df = discover_queries()[name](spark, empty_dir)
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
