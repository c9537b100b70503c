"""The license scan on planted notices. The custom licenses are made up for the tests."""

import re
from itertools import pairwise
from random import Random

import pytest

from rosterlake.llm import licenses, queries
from rosterlake.llm.license_notices import NOTICES, load_common_notices
from rosterlake.llm.licenses import LicenseScanSettings, scan_licenses
from rosterlake.plans.pruning import get_formatted_plan
from rosterlake.schemas import STRING, schema_of
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, run_sql
from tests.support import to_multiset, make_df, collect_rows


def make_templates_df(spark, text_by_license):
    rows = [{"license": name, "text": text} for name, text in text_by_license.items()]
    return make_df(spark, rows, schema_of(license=STRING, text=STRING))


def normalize_text(text):
    return " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "


@pytest.mark.parametrize("band_rows", [1, 2, 4])
def test_uses_minimum_bands_for_target_collision_probability(band_rows):
    settings = LicenseScanSettings(band_rows=band_rows)
    band_miss_probability = 1 - settings.window_similarity**band_rows
    assert (
        band_miss_probability**settings.bands
        <= settings.miss_probability
        < band_miss_probability ** (settings.bands - 1)
    )


def test_each_notice_matches_only_its_license_regardless_of_format_or_position(spark):
    rows, expected = make_edge_case_documents(), []
    for doc_id, (name, notice) in enumerate(NOTICES, 100):
        formatted_notice = (
            notice.upper().replace(" ", "\n * ") if doc_id % 3 else notice
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 5)} {formatted_notice} {generate_text(0, doc_id % 4)}",
            )
        )
        expected.append((doc_id, name, 1.0))
    rows += [(None, f"{generate_text('long', 30_000)} All rights reserved")] * 2
    expected.append((None, "Proprietary", 1.0))
    matches_df = scan_licenses(documents(spark, rows), load_common_notices(spark))
    assert to_multiset(
        collect_rows(matches_df, "doc_id", "license", "containment")
    ) == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", get_formatted_plan(matches_df)
    )


@pytest.mark.parametrize(
    "limit", [licenses.MAX_BROADCAST_WORDS, 0], ids=["broadcast", "shuffle"]
)
def test_edited_notices_match_by_exact_containment(spark, monkeypatch, limit):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", limit)
    rng = Random(2)
    template_words = generate_text("terms", 61).split()
    rows, expected = [], []
    for doc_id in range(80):
        edited_words = [
            word if rng.random() > doc_id / 400 else "edited" for word in template_words
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id)} {' '.join(edited_words)} {generate_text(0, 9)}",
            )
        )
        containment = (
            len(set(pairwise(template_words)) & set(pairwise(edited_words))) / 60
        )
        expected += [(doc_id, "custom", containment)] * (containment >= 0.8)
    templates_df = make_templates_df(
        spark, {"custom": " ".join(template_words), "null": None, "empty": ""}
    )
    matches_df = scan_licenses(documents(spark, rows), templates_df)
    assert 20 < len(expected) < 60
    assert to_multiset(
        collect_rows(matches_df, "doc_id", "license", "containment")
    ) == to_multiset(expected)


def test_scans_long_text_with_broadcast_disabled(spark, monkeypatch, request):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    request.addfinalizer(lambda: spark.conf.unset(config_key))
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", 0)
    rows = [
        (
            1,
            f"{generate_text('long', 100_000)} Released under the MIT License. {generate_text('tail', 9)}",
        )
    ]
    matches_df = scan_licenses(documents(spark, rows), load_common_notices(spark))
    assert collect_rows(matches_df) == [(1, "MIT", 1.0, 100_000)]


def test_empty_documents_or_templates_return_no_matches(spark):
    assert (
        scan_licenses(documents(spark, []), load_common_notices(spark)).collect() == []
    )
    assert (
        scan_licenses(
            documents(spark, [(1, "a b c")]), make_templates_df(spark, {})
        ).collect()
        == []
    )


def test_sample_licenses_match_substring_search(spark, sample_dir):
    _, rows = run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    texts = {doc_id: normalize_text(text) for doc_id, text in rows}
    notices = [(name, normalize_text(notice)) for name, notice in NOTICES]
    expected = {
        (doc_id, name)
        for doc_id in texts
        for name, notice in notices
        if notice in texts[doc_id]
    }
    actual = collect_rows(
        queries.declared_licenses(spark, sample_dir), "doc_id", "license"
    )
    assert expected and to_multiset(actual) == to_multiset(expected)
