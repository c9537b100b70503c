"""Tests for the toxicity model's held-out accuracy. The insults are synthetic nonsense words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import ftrl, queries, toxicity
from rosterlake.schemas import INT, LONG, schema_of
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    run_sql,
    whole_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, collect_rows

LABEL_SCHEMA = schema_of(doc_id=LONG, toxic=INT)


def make_labels_df(spark, pairs):
    return with_conflicting_columns(
        make_df(
            spark, [dict(zip(LABEL_SCHEMA.names, pair)) for pair in pairs], LABEL_SCHEMA
        )
    )


def remark(number):
    """Generate a comment that is toxic when ``number`` is a multiple of three.

    Both classes contain the same two marker words, so only a skip-gram distinguishes them.
    """
    first, second = ("you", "grumpkin") if number % 3 == 0 else ("grumpkin", "you")
    return f"{generate_text(number, 12, 50)} {first} {generate_text(-number, 1)} {second} {generate_text(~number, 9, 50)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, remark(doc_id)) for doc_id in range(100, 1_000)),
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(100, 1_000)]
    labels += [(None, 1), (1, 0), (2, None), (6, 0), (6, 0), (102, 0), (5_000, 1)]
    return toxicity.train_toxicity(
        documents(spark, rows), make_labels_df(spark, labels)
    )


def test_ftrl_learns_predictive_feature_with_sparse_weights():
    rng = np.random.default_rng(0)
    examples = [
        ftrl.Example(np.unique([*rng.integers(1, 500, 10), *[0] * label]), None, label)
        for label in [0, 0, 1] * 300
    ]
    examples = [
        example._replace(values=np.ones(len(example.coordinates)))
        for example in examples
    ]
    weights, bias = ftrl.fit(examples, 500, ftrl.FtrlSettings())
    assert ftrl.sigmoid(bias) < 0.05 and ftrl.sigmoid(bias + weights[0]) > 0.95
    assert np.count_nonzero(weights) < 25


def test_features_are_independent_of_other_texts_in_batch():
    texts = [row[1] for row in make_edge_case_documents()] + ["one", "Two words!"]
    batch_features, _ = toxicity.extract_features(pa.array(texts))
    for text, features in zip(texts, batch_features.rows(), strict=True):
        single_text_features, _ = toxicity.extract_features(
            pa.array([text], pa.string())
        )
        assert features.tolist() == single_text_features.values.tolist()


def test_model_learns_skip_gram_order_with_sparse_weights(model):
    held_out_ids = range(2_000, 2_300)
    scores = toxicity.score_texts(pa.array(map(remark, held_out_ids)), model)
    assert (scores >= 0.3).tolist() == [doc_id % 3 == 0 for doc_id in held_out_ids]
    assert len(model.weights) < 200


def test_scores_edge_case_documents_and_drops_only_toxic_ones(spark, model):
    docs = documents(
        spark, [*make_edge_case_documents(), (None, remark(3_000).upper(), None)]
    )
    scores = collect_rows(docs, toxicity.toxicity_score(spark, model))
    assert all(0 <= score <= 1 for (score,) in scores)
    assert to_multiset(
        whole_documents(toxicity.drop_toxic(docs, model, 0.3))
    ) == to_multiset(make_edge_case_documents())
    assert toxicity.drop_toxic(documents(spark, []), model, 0.3).collect() == []


def test_empty_training_set_yields_zero_scores(spark):
    model = toxicity.train_toxicity(
        documents(spark, []), make_labels_df(spark, [(1, 1)])
    )
    assert toxicity.score_texts(pa.array([remark(3), None]), model).tolist() == [0, 0]


def test_held_out_f1_on_sample_meets_threshold(spark, sample_dir):
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    labels = dict(run_sql(sample_dir, "SELECT doc_id, toxic FROM labels")[1])
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted * labels[row.doc_id] for row in held_out_rows)
    f1 = (
        2
        * true_positives
        / sum(row.predicted + labels[row.doc_id] for row in held_out_rows)
    )
    assert f1 >= 0.8
