"""Test source mixing against an iterative reference implementation of budget allocation."""

import re
from collections import Counter
from itertools import cycle

import pytest

from rosterlake.llm import queries
from rosterlake.llm.mixing import Mixture, mix_sources, plan_mix
from rosterlake.plans.pruning import get_formatted_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    run_sql,
    whole_documents,
    split_words,
)
from tests.support import to_multiset, collect_rows

MIXTURE = Mixture(weights=(5, 2, 1), docs_per_range=10)


def corpus():
    """Return the edge-case documents plus a skewed, a blank and an all-duplicate source."""
    skewed_rows = [
        (doc_id, generate_text(doc_id, doc_id % 90), "Web")
        for doc_id in range(100, 600)
    ]
    return [
        *make_edge_case_documents(),
        *skewed_rows,
        (700, " ", "é"),
        *[(800, generate_text("copied", 70), "z")] * 150,
    ]


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def compute_targets(rows):
    word_counts = count_words_by_source(rows)
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, capped_targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        words_per_weight = (word_counts.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * word_counts[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        capped_targets |= {
            source: 3 * word_counts[source] for source in sources_over_cap
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_plan_meets_the_targets(plan, rows):
    word_counts = count_words_by_source(rows)
    targets = compute_targets(rows)
    sampled_counts = Counter()
    assert to_multiset(row[:2] for row in plan) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan:
        assert row.source_size == word_counts[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - targets[source]) <= 0.5 for source in targets
    )


def test_plan_meets_source_budgets_regardless_of_partitioning(spark):
    docs_df = documents(spark, corpus())
    plan = plan_mix(docs_df, MIXTURE).collect()
    assert_plan_meets_the_targets(plan, corpus())
    assert to_multiset(
        collect_rows(plan_mix(docs_df.repartition(3), MIXTURE))
    ) == to_multiset(plan)


def test_mix_meets_budgets_and_truncates_at_most_one_document_per_source(spark):
    mixed_rows = whole_documents(mix_sources(documents(spark, corpus()), MIXTURE))
    sampled_counts = count_words_by_source(mixed_rows)
    original_rows = set(corpus())
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in compute_targets(corpus()).items()
    )
    truncated_rows = [row for row in mixed_rows if row not in original_rows]
    assert len({source for *_, source in truncated_rows}) == len(truncated_rows)
    for doc_id, text, _ in truncated_rows:
        assert any(
            row[0] == doc_id and (row[1] or "").startswith(text)
            for row in original_rows
        )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), ["a", "b", None][doc_id % 3])
        for doc_id in range(90)
    ]
    mixed_df = mix_sources(
        documents(spark, rows), Mixture({"a": 8, None: 1}, share=0.5)
    )
    assert count_words_by_source(whole_documents(mixed_df)) == {"a": 400, None: 50}


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), MIXTURE).collect() == []


def test_sample_meets_targets_without_python_udfs(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    _, rows = run_sql(sample_dir, "SELECT doc_id, text, source FROM documents")
    assert_plan_meets_the_targets(plan_df.collect(), rows)
    assert not re.search("Python|Arrow|Pandas", get_formatted_plan(plan_df))
