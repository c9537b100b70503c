"""Tests for maximal repeat detection and removal against brute-force references."""

from collections import Counter, defaultdict
from itertools import groupby
from random import Random
from time import monotonic

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterlake.llm import queries, repeats
from rosterlake.llm.ragged import Ragged, ranges
from rosterlake.llm.repeats import (
    RepeatSearchSettings,
    remove_repeats,
    repeat_groups,
    find_repeated_spans,
)
from rosterlake.llm.segments import cut_segments
from rosterlake.llm.suffix_array import build_suffix_array, find_maximal_repeats
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    whole_documents,
)
from tests.support import to_multiset, list_parquet_files, collect_rows


def make_random_strings(seed, count, max_length):
    rng = Random(seed)
    return [
        "".join(rng.choices("ab", k=rng.randint(1, max_length))) for _ in range(count)
    ]


def maximal_repeats(texts, min_length):
    """Return the occurrences of each repeated substring that cannot be extended left or right."""
    occurrences_by_substring = defaultdict(set)
    for row, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:end]].add((row, start, end - start))

    def is_repeat_boundary(adjacent_chars):
        return "" in adjacent_chars or len(adjacent_chars) > 1

    return {
        frozenset(occurrences)
        for occurrences in occurrences_by_substring.values()
        if len(occurrences) > 1
        and is_repeat_boundary(
            {texts[row][:start][-1:] for row, start, _ in occurrences}
        )
        and is_repeat_boundary(
            {texts[row][start + length :][:1] for row, start, length in occurrences}
        )
    }


def collect_repeat_groups(spark, texts, settings):
    groups = defaultdict(set)
    for group_id, length, row, start in collect_rows(
        repeat_groups(documents(spark, enumerate(texts)), settings)
    ):
        groups[group_id].add((row, start, length))
    return list(map(frozenset, groups.values()))


def find_spans_by_brute_force(rows, window_size):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[pos : pos + window_size]
        for text in texts
        for pos in range(len(text) - window_size + 1)
    )
    for row, text in zip(rows, texts):
        repeat_mask = [False] * len(text)
        for pos in range(len(text) - window_size + 1):
            if window_counts[text[pos : pos + window_size]] > 1:
                repeat_mask[pos : pos + window_size] = [True] * window_size
        runs = groupby(range(len(text)), repeat_mask.__getitem__)
        repeated_runs = [list(run) for is_repeated, run in runs if is_repeated]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield row[0], len(text), tuple(
            (run[0], run[-1] + 1) for run in repeated_runs
        ), retained_bytes


@pytest.mark.parametrize("seed", range(10))
def test_interval_tree_finds_all_occurrences_of_each_maximal_repeat(seed):
    texts = [*make_random_strings(seed, 6, 30), "aaaaaaaa", "abab", "abab"]
    strings = Ragged.of(pa.array(texts))
    offsets = ranges(np.zeros(len(texts), int), strings.lengths)
    repeat_columns = find_maximal_repeats(
        strings, build_suffix_array(strings, strings.owners(), offsets), 3
    )
    groups = defaultdict(set)
    for *occurrence, group_id in zip(*(column.tolist() for column in repeat_columns)):
        groups[group_id].add(tuple(occurrence))
    assert set(map(frozenset, groups.values())) == maximal_repeats(texts, 3)


def test_each_window_belongs_to_one_segment_with_content_defined_anchor():
    texts = [*make_random_strings(0, 12, 20_000), "", "short", "a" * 500]
    window_size = 12
    starts, anchors = [], {}
    for block in cut_segments(Ragged.of(pa.array(texts)), window_size, gram=5):
        for row, start, length, anchor, _ in zip(
            *(column.tolist() for column in block)
        ):
            for pos in range(start, start + length - window_size + 1):
                starts.append((row, pos))
                assert (
                    anchors.setdefault(texts[row][pos : pos + window_size], anchor)
                    == anchor
                )
    lengths = enumerate(map(len, texts))
    assert starts == [
        (row, pos) for row, length in lengths for pos in range(length - window_size + 1)
    ]


@pytest.mark.parametrize(
    "search",
    [RepeatSearchSettings(), RepeatSearchSettings(min_length=14, max_variants=3)],
    ids=["defaults", "crowded anchors"],
)
def test_spans_match_brute_force(spark, search):
    passage = generate_text("passage", 120)
    texts = [
        *(
            f"{generate_text(i, 30)} {passage[i:]} {generate_text(-i, 5)}"
            for i in range(30)
        ),
        *(
            f"{delimiter}{generate_text('limit', 99)[:200]}{delimiter}"
            for delimiter in "<>"
        ),
        *(
            f"{delimiter}{generate_text('below', 99)[:199]}{delimiter}"
            for delimiter in "<>"
        ),
        f"{generate_text('own', 50)} and again {generate_text('own', 50)}",
        passage[:150],
        passage[150:300],
        "z" * 201,
        "é" * 3_000,
        *make_random_strings(1, 40, 300),
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts, 100)]
    actual = [
        (
            doc_id,
            n_bytes,
            tuple((span["start"], span["end"]) for span in spans),
            retained_bytes,
        )
        for doc_id, n_bytes, spans, retained_bytes in collect_rows(
            find_repeated_spans(documents(spark, rows), search)
        )
    ]
    assert to_multiset(actual) == to_multiset(
        find_spans_by_brute_force(rows, search.min_length)
    )


def test_scratch_storage_is_linear_in_number_of_overlapping_excerpts(spark):
    passage = generate_text("quoted", 90)
    rng = Random(0)
    rows = [
        (n, passage[rng.randrange(150) : -rng.randrange(1, 150)]) for n in range(400)
    ]
    scratch_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_parquet_files(scratch_dir)
    actual = collect_rows(find_repeated_spans(documents(spark, rows)), "doc_id", "kept")
    assert to_multiset(actual) == to_multiset(
        (row[0], row[3]) for row in find_spans_by_brute_force(rows, 200)
    )

    footers = [
        pq.read_metadata(path).to_dict()
        for path in list_parquet_files(scratch_dir).keys() - files_before
    ]
    row_groups = [group for footer in footers for group in footer["row_groups"]]
    value_count = sum(
        column["num_values"] for group in row_groups for column in group["columns"]
    )
    assert 0 < value_count < 100 * len(rows)


def test_python_worker_batches_fit_socket_buffer(spark, monkeypatch, tmp_path):
    def cut_segments_spy(text, *args):
        (tmp_path / str(len(text.values))).touch()
        return cut_segments(text, *args)

    monkeypatch.setattr(repeats, "cut_segments", cut_segments_spy)
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 1_000)) for doc_id in range(500)]
    )
    assert remove_repeats(docs.coalesce(1)).count() == 500
    assert max(int(path.name) for path in tmp_path.iterdir()) < 2**20


def test_group_includes_every_document_containing_passage(spark):
    passage = generate_text("shared", 20)[:50]
    texts = [
        f"{generate_text(n, 3 * n)}{chr(65 + n)}{passage}{chr(65 + n)}"
        for n in range(20)
    ]
    actual = collect_rows(
        repeat_groups(
            documents(spark, enumerate(texts)), RepeatSearchSettings(min_length=50)
        )
    )
    assert len({group_id for group_id, *_ in actual}) == 1
    expected = [(50, doc_id, text.index(passage)) for doc_id, text in enumerate(texts)]
    assert sorted(row[1:] for row in actual) == expected


def test_long_passage_forms_one_group_despite_partial_overlaps(spark):
    head, middle, tail = (
        f"{generate_text(name, 400)} größer" for name in ("head", "middle", "tail")
    )
    passage = f"{head}{middle} {generate_text('rest', 9)} {tail}"
    texts = [f"<{passage}>", f"((({passage}", f"[{middle}]", f"{tail}!", None, ""]

    def find_occurrences(substring, rows):
        substring = substring.encode()
        return frozenset(
            (row, texts[row].encode().index(substring), len(substring)) for row in rows
        )

    expected = [
        find_occurrences(passage, [0, 1]),
        find_occurrences(middle, [0, 1, 2]),
        find_occurrences(tail, [0, 1, 3]),
    ]
    assert Counter(
        collect_repeat_groups(spark, texts, RepeatSearchSettings())
    ) == Counter(expected)


def test_groups_are_globally_maximal_and_cover_every_repeated_window(spark):
    window_size = 8
    base = "".join(make_random_strings(2, 6, 40))
    texts = [
        *make_random_strings(3, 12, 60),
        base,
        base[9:],
        base[:50],
        f"c{base[20:70]}c",
        "ab" * 30,
    ]
    groups = collect_repeat_groups(
        spark, texts, RepeatSearchSettings(min_length=window_size)
    )
    assert len(set(groups)) == len(groups)
    assert set(groups) <= maximal_repeats(texts, window_size)

    def get_sliding_windows(text):
        return [
            text[pos : pos + window_size] for pos in range(len(text) - window_size + 1)
        ]

    window_counts = Counter(
        window for text in texts for window in get_sliding_windows(text)
    )
    covered_windows = {
        (window, len(group))
        for group in groups
        for row, start, length in group
        for window in get_sliding_windows(texts[row][start : start + length])
    }
    assert {
        (window, count) for window, count in window_counts.items() if count > 1
    } <= covered_windows


def test_duplicate_rows_form_group_spanning_full_text(spark):
    actual = collect_rows(repeat_groups(documents(spark, make_edge_case_documents())))
    assert [row[1:] for row in actual] == [(len(generate_text("twice", 80)), 6, 0)] * 2


def test_removal_preserves_utf8_boundaries_and_rows_without_repeats(spark):
    passage = generate_text("cut", 60)
    # The characters before the passage share their last UTF-8 byte; those after share their first.
    rows = [
        *make_edge_case_documents(),
        (10, f"one é{passage}ä end", "a"),
        (11, f"two ©{passage}ö stop", "b"),
    ]
    expected = [row for row in make_edge_case_documents() if row[0] != 6]
    expected += [(10, "one  end", "a"), (11, "two  stop", "b")]
    assert to_multiset(
        whole_documents(remove_repeats(documents(spark, rows)))
    ) == to_multiset(expected)


def test_removes_many_spans_without_copying_text_per_span(spark):
    rng = Random(0)
    lines = [rng.randbytes(125).hex() for _ in range(24_000)]
    cleaned_df = remove_repeats(
        documents(spark, [(1, "<".join(lines)), (2, ">".join(lines))])
    )
    start_time = monotonic()
    actual = collect_rows(cleaned_df, "doc_id", "text")
    # This takes about a second. Copying the text for each span would take minutes.
    assert monotonic() - start_time < 30
    assert to_multiset(actual) == to_multiset([(1, "<" * 23_999), (2, ">" * 23_999)])


def test_empty_input_returns_no_groups_or_spans(spark):
    assert repeat_groups(documents(spark, [])).collect() == []
    assert find_repeated_spans(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference_sql(spark, tiny_dir):
    result_df = queries.repeated_passages(spark, tiny_dir)
    assert_matches_sql(result_df, tiny_dir, queries.REPEATED_BYTES_SQL)
