"""Tests comparing the generic operators with native window functions and brute-force results."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, length

from rosterlake.maintenance.key_filters import probe_filters, write_filters
from rosterlake.operators import narrowing
from rosterlake.operators.blocked import BlockedWindow
from rosterlake.operators.components import connected_components
from rosterlake.operators.packing import pack
from rosterlake.operators.ranges import find_hot_groups, range_partition_id
from rosterlake.schemas import LONG, STRING, schema_of
from rosterlake.session import default_setting
from tests.support import to_multiset, make_df, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed rows, half in one group, with null values and a sparse, partly negative sort key."""
    rng = Random(1)
    rows = [
        {
            "group": rng.choice(["hot", str(rng.randrange(400))]),
            "position": position,
            "value": rng.choice([None, rng.randrange(1_000)]),
        }
        for position in rng.sample(range(-500_000, 500_000), 4_000)
    ]
    return make_df(spark, rows, schema_of(group=STRING, position=LONG, value=LONG))


@pytest.mark.parametrize("blocks", ["by_position", "by_range", "none"])
def test_blocked_window_matches_native_window(skewed, blocks):
    if blocks == "by_position":
        window = BlockedWindow.by_position(["group"], "position")
    elif blocks == "by_range":
        window = BlockedWindow.by_range(skewed, ["group"], ["position"])
    else:
        window = BlockedWindow(["group"], ["position"])
    value = col("value")
    group_window = Window.partitionBy("group")
    ordered_window = group_window.orderBy("position")
    ordered_exprs = {
        "before": (window.lag(value), lag(value).over(ordered_window)),
        "after": (window.lead(value), lead(value).over(ordered_window)),
        "record": (
            window.max_before(value),
            F.max(value).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        ),
        "sum": (
            window.running_sum(col("position")),
            F.sum("position").over(ordered_window),
        ),
    }
    group_exprs = {
        "least": (window.total(F.min(value), F.min), F.min(value).over(group_window))
    }
    for expr_pairs in (ordered_exprs, group_exprs, ordered_exprs | group_exprs):
        actual_df = window.apply(
            skewed, **{name: pair[0] for name, pair in expr_pairs.items()}
        )
        expected_df = skewed.withColumns(
            {name: pair[1] for name, pair in expr_pairs.items()}
        )
        assert to_multiset(collect_rows(actual_df)) == to_multiset(
            collect_rows(expected_df)
        )


def test_only_hot_group_is_split_into_small_ranges(skewed):
    range_id_col = find_hot_groups(skewed, ["group"], ["position"], 40).piece
    row_counts = Counter(collect_rows(skewed, "group", range_id_col))
    assert {group for group, range_id in row_counts if range_id is not None} == {"hot"}
    assert max(row_counts.values()) < 2 * skewed.count() / 40


def test_range_partition_ids_are_monotonic_and_balanced(skewed):
    df = skewed.withColumn(
        "range", range_partition_id(skewed, ["value", "position"], 16)
    )
    partition_ids = [
        row[0] for row in collect_rows(df.orderBy("value", "position"), "range")
    ]
    assert partition_ids == sorted(partition_ids) and set(partition_ids) == set(
        range(16)
    )
    assert max(Counter(partition_ids).values()) < 1.6 * len(partition_ids) / 16


def test_single_column_range_partitioning_puts_nulls_first(skewed):
    df = skewed.withColumn("range", range_partition_id(skewed, ["value"], 16))
    partition_ids = [row[0] for row in collect_rows(df.orderBy("value"), "range")]
    assert (
        partition_ids == sorted(partition_ids)
        and partition_ids[-1] == 15
        and len(set(partition_ids)) >= 7
    )


def test_over_capacity_broadcast_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_HASHES", 100)
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_BLOCKS", 100)
    candidates_df, unmatched_df = narrowing.split_by_keys(
        spark.range(50_000), spark.range(4_800), ["id"], 4_800
    )
    assert sorted(collect_rows(candidates_df.union(unmatched_df))) == [
        (i,) for i in range(50_000)
    ]
    assert min(collect_rows(unmatched_df)) >= (
        4_800,
    ) and unmatched_df.count() > 0.8 * (50_000 - 4_800)


def test_split_by_keys_broadcasts_only_within_key_limit(spark):
    df, keys_df = spark.range(100), spark.range(10)
    candidates_df, unmatched_df = narrowing.split_by_keys(df, keys_df, ["id"], 10)
    assert (candidates_df.count(), unmatched_df.count()) == (10, 90)
    candidates_df, unmatched_df = narrowing.split_by_keys(
        df, keys_df, ["id"], narrowing.MAX_BROADCAST_KEYS + 1
    )
    assert (candidates_df.count(), unmatched_df.count()) == (100, 0)


@pytest.mark.parametrize("items_per_shard", [3, 40, 10_000])
def test_bin_packing_leaves_no_mergeable_bins(spark, items_per_shard):
    rng = Random(2)
    items = [
        {"group": rng.choice([0, n % 60]), "item": n, "size": rng.randrange(101)}
        for n in range(1_200)
    ]
    schema = schema_of(group=LONG, item=LONG, size=LONG)
    packed = collect_rows(pack(make_df(spark, items, schema), 100, items_per_shard))
    assert to_multiset(row[:3] for row in packed) == to_multiset(
        item.values() for item in items
    )
    bins = defaultdict(dict)
    sizes_by_group = defaultdict(list)
    for group, item, size, bin_id, bin_size in packed:
        bins[group, bin_id, bin_size][item] = size
    for (group, bin_id, bin_size), bin_items in bins.items():
        assert bin_id == min(bin_items) and bin_size == sum(bin_items.values()) <= 100
        sizes_by_group[group].append(bin_size)
    assert all(
        len(sizes) == 1 or sum(sorted(sizes)[:2]) > 100
        for sizes in sizes_by_group.values()
    )


def test_connected_components_finds_chain_star_and_pairs_across_partitions(spark):
    chain = [(n, n + 1) for n in range(2_000)]
    star = [(10_000, n) for n in range(10_001, 13_000)]
    pairs = [(n, n + 1) for n in range(20_000, 20_100, 2)]
    rows = [
        {"hub": a, "node": b}
        for a, b in chain + star + pairs + pairs + [(30_000, 30_000)]
    ]
    edges_df = make_df(spark, rows, schema_of(hub=LONG, node=LONG))
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        node_roots = collect_rows(connected_components(edges_df))
    nodes_by_root = defaultdict(list)
    for node, root in sorted(node_roots):
        nodes_by_root[root].append(node)
    expected = [range(2_001), range(10_000, 13_000), *pairs, [30_000]]
    assert sorted(nodes_by_root.values()) == [list(component) for component in expected]


def test_bloom_filters_are_small_and_accurate_at_any_partition_size(spark, tmp_path):
    keys_df = spark.range(60_000).select(col("id").cast("string"))
    indexed_df = keys_df.withColumn("digits", length("id"))
    filters_df = write_filters(indexed_df, ["digits"], "id", str(tmp_path))
    assert (
        "id" not in filters_df.columns and filters_df.count() < indexed_df.count() / 4
    )
    probe_df = spark.range(-60_000, 60_000).select(col("id").cast("string"))
    hits = collect_rows(probe_filters(filters_df, ["digits"], probe_df, "id"))
    expected_hits = set(collect_rows(indexed_df))
    assert expected_hits <= set(hits) and len(hits) == len(set(hits))
    assert len(hits) - len(expected_hits) < 5 * probe_df.count() / 4_000
