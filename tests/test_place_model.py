"""Tests for scoring users against every candidate label supported by their features."""

import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from rosterlake import storage
from rosterlake.plans.pruning import get_formatted_plan
from rosterlake.reports import place_model
from tests.support import to_multiset, collect_rows, versions


def test_feature_scores_are_summed_without_exploding_user_label_pairs(
    spark, monkeypatch
):
    plans = {}
    original_materialize = storage.materialize

    def materialize_spy(df, purpose):
        plans[purpose] = get_formatted_plan(df)
        return original_materialize(df, purpose)

    monkeypatch.setattr(storage, "materialize", materialize_spy)
    monkeypatch.setattr(place_model, "_SMOOTHINGS", [1.0])
    # All user data is synthetic.
    north_features = {"zipcode": "11000", "phone": "100-0000-0000", "lastname": "Ard"}
    south_features = {"zipcode": "22000", "phone": "200-0000-0000", "lastname": "Bel"}
    users_df = versions(
        spark,
        {"id": "n", "state": "North", **north_features},
        {"id": "s", "state": "South", **south_features},
        {"id": "all-0", "state": "North", **north_features},
        {
            "id": "two-1",
            "state": "South",
            **north_features,
            "phone": south_features["phone"],
        },
        {"id": "name", "state": "unknown", "lastname": " ARD "},
        {"id": "none", "state": "unknown"},
    )
    predictions = place_model.predict_places(users_df)

    # Each feature triples the odds of its label; ties go to the label that sorts last.
    expected = [
        ("all-0", "North", 27 / 28),
        ("two-1", "North", 9 / 12),
        ("name", "North", 3 / 4),
        ("none", "South", 1 / 2),
    ]
    assert to_multiset(
        collect_rows(predictions.rows, "id", "predicted_state", "confidence")
    ) == to_multiset(expected)
    assert predictions.accuracy == 0.5
    assert "Generate" not in plans["proposed-places"]


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_user_rows_are_not_shuffled_with_evidence_when_broadcast_is_disabled(
    spark, monkeypatch, no_broadcasts
):
    shuffle_inputs = []
    original_materialize = storage.materialize

    def materialize_spy(df, purpose):
        shuffle_inputs.extend(
            re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(df))
        )
        return original_materialize(df, purpose)

    monkeypatch.setattr(storage, "materialize", materialize_spy)
    # All user data is synthetic.
    features = {"zipcode": "11000", "phone": "100-0000-0000", "lastname": "Ard"}
    users_df = versions(spark, {"id": "a", **features}, {"id": "b-0", **features})
    assert place_model.predict_places(users_df).accuracy == 1

    evidence_shuffles = [columns for columns in shuffle_inputs if "evidence" in columns]
    assert evidence_shuffles
    assert [
        columns for columns in evidence_shuffles if re.search(r"\bid#", columns)
    ] == []


def test_posterior_is_exact_with_small_slice_block_and_step_sizes(spark, monkeypatch):
    monkeypatch.setattr(place_model, "_SMOOTHINGS", [1.0])
    monkeypatch.setattr(place_model, "_USERS_PER_BLOCK", 5)
    monkeypatch.setattr(place_model, "_ENTRIES_PER_SLICE", 12)
    monkeypatch.setattr(place_model, "_ENTRIES_PER_STEP", 30)
    # All user data is synthetic. The last value of each feature is unseen during training.
    feature_values = {
        "zipcode": [None, "11000", "22000", "33000", "44000"],
        "phone": [None, "100-0000-0000", "200-0000-0000", "300-0000-0000"],
        "lastname": [None, "", "100", "ard", "bel", "cor", "dun"],
    }
    choice = Random(1).choice
    training_users = [
        {
            "id": f"{n}k",
            "state": choice("ABCDE"),
            **{f: choice(v[:-1]) for f, v in feature_values.items()},
        }
        for n in range(64)
    ]
    unlabelled_users = [
        {
            "id": f"{n}s",
            "state": "unknown",
            **{f: choice(v) for f, v in feature_values.items()},
        }
        for n in range(120)
    ]

    def compute_expected_prediction(user):
        weights = {}
        for state, count in Counter(row["state"] for row in training_users).items():
            weights[state] = prior = Fraction(count, len(training_users))
            for field in (field for field in feature_values if user[field] is not None):
                matching_states = [
                    row["state"] for row in training_users if row[field] == user[field]
                ]
                weights[state] *= 1 + matching_states.count(state) / prior
        weight, state = max((weight, state) for state, weight in weights.items())
        return user["id"], state, float(weight / sum(weights.values()))

    predictions_df = place_model.predict_places(
        versions(spark, *training_users, *unlabelled_users)
    ).rows
    assert to_multiset(
        collect_rows(predictions_df, "id", "predicted_state", "confidence")
    ) == to_multiset(map(compute_expected_prediction, unlabelled_users))


def test_predictions_are_null_without_training_data(spark):
    users_df = versions(
        spark, {"id": "a", "state": "unknown", "zipcode": "11000"}, {"id": "b-0"}
    )
    expected = [("a", "infer", None, None, None), ("b-0", "check", None, None, None)]
    assert to_multiset(
        collect_rows(place_model.predict_places(users_df).rows)
    ) == to_multiset(expected)
