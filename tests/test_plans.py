"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from rosterlake.plans.pruning import get_formatted_plan
from rosterlake.producer.generate import generate_users
from rosterlake.producer.vocabulary import load_default_cities, load_default_words
from rosterlake.queries import discover_queries

SHUFFLE_COUNTS = {
    "decode_user_log": 0,
    "realtime_view": 1,
    "table_as_of": 1,
    "incremental_changes": 1,
    "clean_user_places": 1,
    "approx_message_sizes": 1,
    "classify_updates": 2,
    "find_lost_records": 2,
    "recent_users_per_partition": 2,
}


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda query_name: get_formatted_plan(
        discover_queries()[query_name](spark, sample_dir)
    )


def count_operators(plan, operator_pattern):
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_query_has_expected_shuffle_count(plan_of, name):
    plan = plan_of(name)
    assert count_operators(plan, "Exchange") == SHUFFLE_COUNTS[name]
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_window_group_limit_reduces_hot_keys_before_shuffle(plan_of):
    plan = plan_of("recent_users_per_partition")
    assert "row_number(), 1, Partial" in plan and "row_number(), 5, Partial" in plan


def test_place_filter_and_projection_are_pushed_below_merge(plan_of):
    plan = plan_of("recent_city_users")
    assert "EqualTo(city,Korvassa)" in plan and "address" not in plan


def test_log_metadata_queries_prune_message_value_column(plan_of):
    assert "msg_value" not in plan_of("log_offset_gaps") + plan_of(
        "log_lateness_report"
    )


def test_filter_does_not_reparse_json(plan_of):
    assert plan_of("find_lost_records").count("from_json") == 1


def test_partition_path_filter_is_pushed_down_as_equality_predicates(plan_of):
    assert "EqualTo(city,Korvassa)" in plan_of("partition_path_filter")


def test_preview_pushes_down_bounded_id_filter(plan_of):
    plan = plan_of("preview_users")
    [ids] = re.findall(r"In\(id, \[(.*?)\]", plan)
    assert count_operators(plan, "Scan") == 1 and len(ids.split(",")) <= 30


def test_generate_users_has_one_join_and_no_shuffle(spark):
    lookup_dfs = load_default_cities(spark), load_default_words(spark)
    plan = get_formatted_plan(generate_users(10**9, 1, *lookup_dfs, date(2025, 3, 15)))
    assert (
        count_operators(plan, r"\w*Join") == 1
        and count_operators(plan, "Exchange") == 0
    )
    assert "lambdafunction" not in plan
