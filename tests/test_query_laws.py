"""Invariant and error-bound tests for queries with approximate or non-unique results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from math import sqrt
from pathlib import Path
from statistics import mean
from urllib.parse import urlparse

from rosterlake.queries import (
    analyst,
    files,
    ingest,
    listing,
    log,
    maintenance,
    monitors,
    people,
    upserts,
    views,
)
from rosterlake.queries import relations as sql
from rosterlake.schemas import PLACE, USER_KEY
from rosterlake.table.settings import MAX_FILE_BYTES
from tests.support import (
    DEFAULT_PLACE,
    assert_matches_sql,
    to_multiset,
    list_parquet_files,
    collect_rows,
    fetch_sql_rows,
)

UUID_PATTERN = re.compile(
    "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def is_near_expectation(count, trials, probability):
    return (
        abs(count - trials * probability)
        <= 6 * sqrt(trials * probability * (1 - probability)) + 3
    )


def test_stream_ingestion_keeps_latest_message_per_key(spark, data_dir):
    users_df = ingest.ingest_user_stream(spark, data_dir)
    expected_sql = f"SELECT {sql.FIELDS}, {sql.PARTITION_PATH} AS partition_path FROM {sql.LATEST_MESSAGES}"
    assert_matches_sql(users_df.drop("ingestion_time"), data_dir, expected_sql)
    assert users_df.filter("ingestion_time IS NULL").isEmpty()


def test_generated_users_are_valid_and_evenly_distributed(spark, data_dir):
    users = files.generate_user_files(spark, data_dir).collect()
    places = fetch_sql_rows(data_dir, "SELECT country, state, city FROM city_states")
    words = group_by_key(
        fetch_sql_rows(data_dir, "SELECT country || word_kind, word FROM locale_words")
    )
    assert [(len({user.id for user in users}),)] == fetch_sql_rows(
        data_dir, "SELECT count(*) FROM user_lines"
    )
    for user in users:
        assert None not in user and UUID_PATTERN.fullmatch(user.id)
        assert (user.country, user.state, user.city) in places
        assert date(1994, 3, 16) <= date.fromisoformat(user.dob) <= date(2005, 3, 15)
        assert re.search("[0-9]", user.phone) and user.zipcode.isdigit()
        domain = user.email.partition("@")[2]
        sampled_words = {
            "firstname": user.firstname,
            "lastname": user.lastname,
            "domain": domain,
        }
        assert all(
            word in words.get(user.country + kind, [word])
            for kind, word in sampled_words.items()
        )
        streets = words.get(user.country + "street", [""])
        assert any(street.replace("\n", ", ") in user.address for street in streets)
        assert "\n" not in user.address
    cities_per_country = Counter(country for country, _, _ in places)
    users_per_country = Counter(user.country for user in users)
    users_per_city = Counter((user.country, user.city) for user in users)
    for country, _, city in places:
        probability = 1 / len(cities_per_country)
        assert is_near_expectation(users_per_country[country], len(users), probability)
        assert is_near_expectation(
            users_per_city[country, city],
            len(users),
            probability / cities_per_country[country],
        )


def test_previews_return_ten_distinct_matching_rows(spark, data_dir):
    view_rows = set(
        fetch_sql_rows(
            data_dir, f"SELECT {sql.KEY}, firstname, email FROM {sql.COMPACTED}"
        )
    )
    previews = group_by_key(
        (row[0], row[1:]) for row in collect_rows(views.preview_users(spark, data_dir))
    )
    for name, levels in {"all": 0, "state": 2, "city": 3}.items():
        matching_rows = {
            row
            for row in view_rows
            if row[:levels] == tuple(DEFAULT_PLACE.values())[:levels]
        }
        assert sorted(row[0] for row in previews[name]) == list(range(1, 11))
        assert len({row[1:] for row in previews[name]} & matching_rows) == 10


def test_partition_pruning_scans_only_filtered_state(spark, sample_dir):
    scans = analyst.explain_partition_pruning(spark, sample_dir).collect()
    [(folder_count, user_count)] = fetch_sql_rows(
        sample_dir,
        f"""SELECT count(DISTINCT (city, {sql.IS_COMPACTED})), count(DISTINCT (city, id))
            FROM user_versions WHERE country = '{views.COUNTRY}' AND state = '{views.STATE}'""",
    )
    assert sum(scan.folders_read for scan in scans) == folder_count
    for scan in scans:
        assert views.STATE in scan.partition_filters and "PartitionFilters" in scan.plan
        assert scan.files_read < scan.files_listed / 10
        assert scan.rows_found == user_count


def test_small_file_merge_plan_leaves_no_mergeable_targets(spark, data_dir):
    plan = listing.plan_small_file_merges(spark, data_dir).collect()
    small_files_sql = f"""
        SELECT file_id, partition_path, size_bytes FROM {sql.COMMITTED_FILES}
        WHERE file_kind = 'base' AND group_id IS NOT NULL
        QUALIFY commit_id = max(commit_id) OVER (PARTITION BY partition_path, group_id)
            AND size_bytes < {MAX_FILE_BYTES}"""
    assert to_multiset(row[:3] for row in plan) == to_multiset(
        fetch_sql_rows(data_dir, small_files_sql)
    )
    targets = group_by_key(
        ((row.partition_path, row.target_id, row.target_bytes), row) for row in plan
    )
    for (_, target_id, target_bytes), source_files in targets.items():
        assert target_id == min(file.file_id for file in source_files)
        assert (
            target_bytes
            == sum(file.size_bytes for file in source_files)
            <= MAX_FILE_BYTES
        )
    for sizes in group_by_key((path, size) for path, _, size in targets).values():
        assert len(sizes) == 1 or sum(sorted(sizes)[:2]) > MAX_FILE_BYTES


def test_resized_small_partitions_have_one_file(spark, data_dir):
    sizes_df = maintenance.resize_table_files(spark, data_dir)
    expected_sql = f"""SELECT {sql.PLACE_LIST}, count(*) AS row_count,
                          max(version_id) AS newest_version, 1 AS file_count
                   FROM {sql.CURRENT} GROUP BY ALL"""
    assert_matches_sql(
        sizes_df.drop("total_bytes", "largest_file_bytes"), data_dir, expected_sql
    )
    assert all(
        0 < row.total_bytes == row.largest_file_bytes for row in sizes_df.collect()
    )


def test_buckets_are_balanced_and_determined_by_id(spark, data_dir):
    bucketed_df = maintenance.bucket_user_table(spark, data_dir)
    expected_sql = f"SELECT {sql.KEY}, version_id FROM {sql.CURRENT}"
    assert_matches_sql(bucketed_df.drop("bucket_no"), data_dir, expected_sql)
    assignments = set(collect_rows(bucketed_df, "id", "bucket_no"))
    id_count = len(dict(assignments))
    bucket_sizes = Counter(bucket for _, bucket in assignments)
    assert len(assignments) == id_count and set(bucket_sizes) <= set(range(8))
    assert all(
        abs(bucket_sizes[bucket] - id_count / 8) <= 2 * sqrt(id_count)
        for bucket in range(8)
    )


def test_upsert_preserves_bucketing_and_rewrites_only_affected_buckets(
    spark, awkward_dir
):
    users_df = maintenance.maintain_bucketed_table(spark, awkward_dir)
    expected_sql = (
        f"SELECT {sql.KEY}, email, ingestion_time FROM ({upserts.UPSERTED_USERS_SQL})"
    )
    assert_matches_sql(
        users_df.select(*USER_KEY, "email", "ingestion_time"), awkward_dir, expected_sql
    )
    update_keys = set(
        fetch_sql_rows(awkward_dir, f"SELECT {sql.KEY} FROM {sql.KEYED_UPDATES}")
    )
    rows_by_bucket = group_by_key(
        ((*row[:3], row.bucket_no), row) for row in users_df.collect()
    )
    assert len(
        {row.file_path for rows in rows_by_bucket.values() for row in rows}
    ) == len(rows_by_bucket)
    for rows in rows_by_bucket.values():
        assert {row.rewritten for row in rows} == {
            any(row[:4] in update_keys for row in rows)
        }


def test_column_stats_index_matches_each_write(spark, data_dir):
    ranges_df = maintenance.keep_column_stats_on_write(spark, data_dir)
    assert_matches_sql(
        ranges_df.drop("file_count"), data_dir, maintenance.WRITTEN_RANGES_SQL
    )
    assert set(collect_rows(ranges_df, "file_count")) == {(1,)}


def test_search_by_name_skips_most_files(spark, sample_dir):
    scanned_files = maintenance.search_users_by_name(spark, sample_dir).inputFiles()
    all_files = list_parquet_files(Path(urlparse(scanned_files[0]).path).parent)
    assert len(scanned_files) <= len(all_files) / 4


def test_zorder_interleaves_rank_bits_and_orders_files(spark, data_dir):
    zordered_df = maintenance.zorder_rewrite(spark, data_dir)
    expected_sql = f"SELECT {sql.KEY}, version_id FROM {sql.CURRENT}"
    assert_matches_sql(
        zordered_df.select(*USER_KEY, "version_id"), data_dir, expected_sql
    )
    rows = zordered_df.collect()
    values = {column: sorted({row[column] for row in rows}) for column in PLACE}
    for row in rows:
        scaled_ranks = [
            values[column].index(row[column]) * 65_536 // len(values[column])
            for column in PLACE
        ]
        bit_groups = zip(*(f"{rank:016b}" for rank in scaled_ranks))
        assert row.z_value == int("".join(map("".join, bit_groups)), 2)
    z_values_in_file_order = [
        z_value for _, z_value in sorted((row.file_no, row.z_value) for row in rows)
    ]
    assert z_values_in_file_order == sorted(z_values_in_file_order)


def test_clustering_preserves_all_rows(spark, awkward_dir):
    clustered_df = maintenance.cluster_for_range_reads(spark, awkward_dir)
    expected_sql = f"SELECT {sql.KEY}, dob, zipcode FROM {sql.CURRENT}"
    assert_matches_sql(clustered_df.drop("slice_no"), awkward_dir, expected_sql)


def test_slices_are_balanced_with_narrow_ranges_in_both_columns(spark, sample_dir):
    rows = maintenance.cluster_for_range_reads(spark, sample_dir).collect()
    slices = group_by_key((row.slice_no, row) for row in rows)
    assert set(slices) == set(range(64))
    assert max(map(len, slices.values())) <= len(rows) / 32
    for column in maintenance.RANGE_COLUMNS:
        sorted_values = sorted(row[column] for row in rows if row[column] is not None)
        slice_values = [
            [row[column] for row in group if row[column] is not None]
            for group in slices.values()
        ]
        rank_spans = [
            (
                bisect_right(sorted_values, max(values))
                - bisect_left(sorted_values, min(values))
                if values
                else 0
            )
            for values in slice_values
        ]
        assert mean(rank_spans) / len(sorted_values) <= 0.35


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark, data_dir):
    candidates = collect_rows(maintenance.bloom_candidate_partitions(spark, data_dir))
    lookup_ids = {
        row[0] for row in fetch_sql_rows(data_dir, "SELECT id FROM user_updates")
    } - {None}
    stored_keys = set(
        fetch_sql_rows(data_dir, f"SELECT id, {sql.PLACE_LIST} FROM user_versions")
    )
    true_matches = {key for key in stored_keys if key[0] in lookup_ids}
    negative_count = len(lookup_ids) * len({key[1:] for key in stored_keys}) - len(
        true_matches
    )
    assert true_matches <= set(candidates) and len(set(candidates)) == len(candidates)
    assert len(candidates) - len(true_matches) <= negative_count / 1_000 + 10


def test_distinct_user_estimates_are_within_tolerance(spark, data_dir):
    estimates = sorted(collect_rows(people.approx_distinct_users(spark, data_dir)))
    exact_counts_sql = """
        WITH days AS (SELECT *, ingestion_time::DATE AS day FROM user_versions)
        SELECT country, day, count(*), count(DISTINCT id),
               (SELECT count(DISTINCT id) FROM days earlier
                WHERE earlier.country = days.country AND earlier.day <= days.day)
        FROM days GROUP BY country, day"""
    for estimate, exact in zip(
        estimates, sorted(fetch_sql_rows(data_dir, exact_counts_sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert all(abs(estimate[i] - exact[i]) <= 0.05 * exact[i] for i in (3, 4))


def test_hot_ids_include_all_heavy_hitters_and_exclude_infrequent_ids(spark, data_dir):
    estimates = monitors.approx_hot_ids(spark, data_dir).collect()
    counts = dict(
        fetch_sql_rows(
            data_dir, f"SELECT id, count(*) FROM {sql.KEYED_MESSAGES} GROUP BY id"
        )
    )
    total = sum(counts.values())
    hot_ids = {user_id for user_id, count in counts.items() if count >= total / 100}
    assert hot_ids and hot_ids <= {row.id for row in estimates}
    for row in estimates:
        assert row.total_messages == total and counts[row.id] >= total / 200
        assert abs(row.message_estimate - counts[row.id]) <= total / 200


def test_size_percentiles_are_within_rank_error_bounds(spark, data_dir):
    estimates = sorted(collect_rows(log.approx_message_sizes(spark, data_dir)))
    sizes_sql = """SELECT log_time::DATE, octet_length(msg_value) FROM user_log
                  WHERE msg_value IS NOT NULL ORDER BY ALL"""
    sizes_by_day = group_by_key(fetch_sql_rows(data_dir, sizes_sql))
    assert [row[:2] for row in estimates] == [
        (d, n) for d in sizes_by_day for n in (500, 900, 990, 999)
    ]
    for day, per_mille, size, count in estimates:
        assert count == len(sizes_by_day[day]) and size in sizes_by_day[day]
        assert (
            bisect_left(sizes_by_day[day], size) <= (per_mille + 1) / 1_000 * count + 1
        )
        assert (
            bisect_right(sizes_by_day[day], size) >= (per_mille - 1) / 1_000 * count - 1
        )
    assert all(
        low[2] <= high[2] for low, high in pairwise(estimates) if low[0] == high[0]
    )


def test_linked_accounts_match_brute_force_connected_components(spark, data_dir):
    rows = fetch_sql_rows(data_dir, "SELECT id, email, phone FROM user_versions")
    components = {row[0]: {row[0]} for row in rows}
    first_id_by_contact = {}
    for user_id, email, phone in rows:
        digits = re.sub("[^0-9]", "", phone or "")
        contacts = [digits] if digits.strip("0") else []
        contacts += [email.strip(" ").encode().lower()] if "@" in (email or "") else []
        for contact in contacts:
            merged = (
                components[user_id]
                | components[first_id_by_contact.setdefault(contact, user_id)]
            )
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (user_id, min(members), len(members)) for user_id, members in components.items()
    ]
    assert to_multiset(
        collect_rows(people.link_duplicate_accounts(spark, data_dir))
    ) == to_multiset(expected)


ROLES_SQL = f"""
    SELECT id, CASE WHEN 'unknown' IN (country, state) THEN 'infer'
                    WHEN right(id, 1) IN ('0', '1', '2') THEN 'check' ELSE 'train' END,
           country, state, length(zipcode) || ':' || left(zipcode, 2)
    FROM {sql.LATEST_PER_ID}"""


def test_predicted_places_come_from_training_labels(spark, data_dir):
    predictions = people.infer_unknown_places(spark, data_dir).collect()
    users = fetch_sql_rows(data_dir, ROLES_SQL)
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        row[:2] for row in users if row[1] != "train"
    )
    assert {row[2:4] for row in predictions} <= {
        row[2:4] for row in users if row[1] == "train"
    }
    assert all(0 < row.confidence <= 1 for row in predictions)


def test_predicted_places_match_or_beat_zipcode_baseline_on_holdout(spark, sample_dir):
    predictions = {
        row.id: row for row in people.infer_unknown_places(spark, sample_dir).collect()
    }
    splits = group_by_key(
        (row[1], row) for row in fetch_sql_rows(sample_dir, ROLES_SQL)
    )
    places_by_prefix = group_by_key(
        (row[4], row[2:4]) for row in splits["train"] if row[4]
    )
    baseline = {
        prefix: Counter(places).most_common(1)[0][0]
        for prefix, places in places_by_prefix.items()
    }
    accuracy = mean(predictions[row[0]][2:4] == row[2:4] for row in splits["check"])
    assert accuracy >= mean(baseline.get(row[4]) == row[2:4] for row in splits["check"])
    assert (
        abs(mean(predictions[row[0]].confidence for row in splits["check"]) - accuracy)
        < 0.1
    )
