"""Test the CRF against brute force and extraction on held-out pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from rosterlake.llm import crf, extraction, queries
from rosterlake.llm.page_blocks import extract_leaf_blocks
from rosterlake.llm.page_layouts import labelled_page
from rosterlake.schemas import STRING, schema_of
from tests.llm.corpus import generate_text, run_sql, with_conflicting_columns
from tests.support import to_multiset, make_df, collect_rows

CHAIN = crf.Chain(
    features=[5, 3, 12, 0, 9, 7], kinds=[0, 1, 1, 0, 1, 0], labels=[0, 1, 1, 0, 0, 1]
)
ARTICLE_PARAGRAPHS = [f"{generate_text(seed, 45)}." for seed in range(3)]
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


@pytest.fixture(scope="module")
def model(spark):
    return extraction.train_extractor(extraction.generate_training_pages(spark))


def make_pages_df(spark, pages):
    return with_conflicting_columns(
        make_df(spark, [{"html": page} for page in pages], schema_of(html=STRING))
    )


def make_random_model(seed):
    rng = np.random.default_rng(seed)
    return crf.Model(rng.normal(size=4), rng.normal(size=(2, 2, 2)))


def score_all_labellings(model):
    emission_scores = crf.score_items(model, CHAIN.features)
    return {
        labels: emission_scores @ labels
        + model.transitions[CHAIN.kinds[1:], labels[:-1], labels[1:]].sum()
        for labels in product([0, 1], repeat=len(emission_scores))
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_log_likelihood_match_brute_force(seed):
    model = make_random_model(seed)
    scores = score_all_labellings(model)
    decoded = crf.viterbi(
        model, crf.score_items(model, CHAIN.features).tolist(), CHAIN.kinds
    )
    assert tuple(decoded) == max(scores, key=scores.get)
    expected = scores[tuple(CHAIN.labels)] - np.logaddexp.reduce(list(scores.values()))
    assert crf.LogLikelihood([CHAIN], 4).evaluate(model)[0] == pytest.approx(expected)


def test_gradient_matches_finite_difference():
    log_likelihood = crf.LogLikelihood([crf.Chain([6], [0], [1]), CHAIN], 4)
    model = make_random_model(0)
    direction = make_random_model(1)
    epsilon = 1e-6
    value, gradient = log_likelihood.evaluate(model)
    perturbed_value, _ = log_likelihood.evaluate(
        crf.Model(*(a + epsilon * b for a, b in zip(model, direction)))
    )
    directional_derivative = sum((a * b).sum() for a, b in zip(gradient, direction))
    assert (perturbed_value - value) / epsilon == pytest.approx(
        directional_derivative, rel=1e-3
    )


def test_held_out_layouts_have_high_exact_match_rate(model):
    pages = [labelled_page(seed) for seed in range(5_000, 5_400)]
    expected = [
        " ".join(
            block.text for block in extract_leaf_blocks(page) if block.is_labelled_main
        )
        for page in pages
    ]
    unlabelled_pages = [re.sub(r' data-main="\d"', "", page) for page in pages]
    actual = extraction.extract_texts(unlabelled_pages, model)
    assert (
        np.mean(
            [text == expected_text for text, expected_text in zip(actual, expected)]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "layout",
    [
        """<header><h1>Site</h1>{links}</header><div class="cookie-notice">We use cookies.</div>
           <main><article><h1>Title</h1><p>{0}<div class="ad">Buy this now.</div><p>{1}<p>{2}
           </article><section id="comments"><article><p>{other}</article></section></main>
           <aside><p>{other}</aside><form><p>Write to us.<input></form><footer>&copy; Site""",
        """<div id="menu">{links}</div><div class="entry-content"><h2>Title</h2><p>{0}</p><p>{1}</p>
           <p>{2}</p></div><div class="sideBar"><p>{other}</p></div>
           <div id="footer">Imprint</div>""",
        """<div>{links}</div><div><h1>Title</h1><p>{0}</p><p>{1}</p><p>{2}</p></div>
           <div>&copy; Site</div>""",
    ],
    ids=["semantic", "named", "bare"],
)
def test_removes_boilerplate_from_handwritten_page(model, layout):
    page = layout.format(
        *ARTICLE_PARAGRAPHS, links=NAV_LINKS_HTML, other=generate_text("other", 150)
    )
    assert extraction.extract_texts([page], model) == [
        " ".join(["Title", *ARTICLE_PARAGRAPHS])
    ]


def test_extracts_expected_text_from_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><script>never closed <p>{ARTICLE_PARAGRAPHS[0]}",
            "",
        ),
        (
            f"<article><p title='a>b'>x &lt;y&gt; &amp;amp; &#233;\n\t<b>bo</b>ld<br>{ARTICLE_PARAGRAPHS[0]}"
            "<!-- <p>no --><script>'</p>'</script><style>p{}</style><a href=",
            f"x <y> &amp; é bold {ARTICLE_PARAGRAPHS[0]}",
        ),
        ("<article>" + "<div>" * 20_000 + ARTICLE_PARAGRAPHS[0], ARTICLE_PARAGRAPHS[0]),
        (
            "<article>" + f"<p>{ARTICLE_PARAGRAPHS[1]}" * 10_000,
            " ".join([ARTICLE_PARAGRAPHS[1]] * 10_000),
        ),
    ]
    pages_df = make_pages_df(spark, [page for page, _ in cases])
    assert to_multiset(
        collect_rows(pages_df, "html", extraction.extract_main_text(model))
    ) == to_multiset(cases)


def test_extraction_and_training_handle_empty_input(spark, model):
    assert (
        collect_rows(make_pages_df(spark, []), extraction.extract_main_text(model))
        == []
    )
    untrained_model = extraction.train_extractor(make_pages_df(spark, [None]))
    assert extraction.extract_texts(
        [f"<article>{ARTICLE_PARAGRAPHS[0]}"], untrained_model
    ) == [""]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in run_sql(
        sample_dir, "SELECT page_id, url, html FROM pages"
    )[1]:
        article = page.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(
        collect_rows(queries.page_texts(spark, sample_dir))
    ) == to_multiset(expected)
