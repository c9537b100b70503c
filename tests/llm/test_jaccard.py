"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from rosterlake.llm import queries
from rosterlake.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from rosterlake.llm.signatures import SimilaritySettings, generate_signatures
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    compute_component_ids,
    make_edge_case_documents,
    generate_text,
    whole_documents,
    split_words,
)
from tests.support import to_multiset, collect_rows


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def cluster_by_brute_force(rows, similarity):
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for row in rows:
        words = [word.encode().lower() for word in split_words(row[1])]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_similar(shingle_sets[a], shingle_sets[b], similarity.percent)
    ]
    ids = [row[0] for row in rows]
    return list(zip(ids, map(len, shingle_sets), compute_component_ids(ids, edges)))


def make_near_duplicate_chain(seed, num_texts, num_words, vocab_size):
    """Yield successive random edits of a text. Larger edits break the near-duplicate chain."""
    rng = Random(seed)
    words = generate_text(seed, num_words, vocab_size).split()
    for _ in range(num_texts):
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(num_words)] = f"w{rng.randrange(vocab_size)}"
        yield " ".join(words)


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_similar_sets_share_signature_after_size_filter(percent):
    settings = SimilaritySettings(percent=percent, class_frequencies=(4, 16))
    rng = np.random.default_rng(percent)
    tokens = rng.integers(0, 2**63, 300).astype(np.uint64)
    levels = rng.integers(1, 7, 300)

    def get_candidate_signatures(members, other):
        batches = generate_signatures(
            tokens[members], levels[members], len(members), settings
        )
        return {
            signature
            for signatures, max_sizes in batches
            for signature in signatures[max_sizes >= len(other)]
        }

    for union_size in rng.integers(1, 150, 400):
        members = rng.permutation(len(tokens))[:union_size]
        num_unshared = union_size * (100 - percent) // 100
        num_left_only = rng.integers(num_unshared + 1)
        left = members[: union_size - num_unshared + num_left_only]
        right = members[num_left_only:]
        assert is_similar(set(left), set(right), percent)
        assert get_candidate_signatures(left, right) & get_candidate_signatures(
            right, left
        )


@pytest.mark.parametrize(
    ("similarity", "vocabulary", "length"),
    [
        (SimilaritySettings(), 5_000, 90),
        (SimilaritySettings(2, 75, class_frequencies=(4, 16)), 9, 20),
    ],
    ids=["rare tokens", "frequent tokens"],
)
def test_groups_match_brute_force(spark, similarity, vocabulary, length):
    texts = [
        text
        for seed in range(8)
        for text in make_near_duplicate_chain(seed, 25, length, vocabulary)
    ]
    texts += ["A b\tC", "a B\n c ", "a b", "É", "é", "a b c d e f g", "a b c d e f g h"]
    rows = [
        *make_edge_case_documents(),
        *zip(Random(0).sample(range(100, 999), len(texts)), texts),
    ]
    expected = cluster_by_brute_force(rows, similarity)
    assert 25 < len({component_id for *_, component_id in expected}) < len(rows) - 50
    assert to_multiset(
        collect_rows(near_duplicate_groups(documents(spark, rows), similarity))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text("original", 100)
    duplicates = [(n, text + f" ending{n}" * (n % 2), "web") for n in range(100, 400)]
    rows = [*make_edge_case_documents(), (None, text, "web"), *duplicates]
    deduplicated_rows = whole_documents(drop_near_duplicates(documents(spark, rows)))
    assert to_multiset(deduplicated_rows) == to_multiset(
        {*make_edge_case_documents(), duplicates[0]}
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, tiny_dir):
    result_df = queries.near_duplicate_documents(spark, tiny_dir)
    assert_matches_sql(result_df, tiny_dir, queries.DOCUMENT_GROUPS_SQL)
