"""Predict a country and state for users whose country or state is ``unknown``.

The model is a naive Bayes classifier over a few features per user (the ``clues`` column), stored
in DataFrames and scored in blocks. A feature value multiplies the odds of a label by
``1 + count / (smoothing * prior)``. Smoothing is tuned per feature by leave-one-out likelihood, so
an uninformative feature gets negligible weight.
"""

import logging
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from rosterlake import storage
from rosterlake.functions.places import UNKNOWN
from rosterlake.operators.latest import latest
from rosterlake.schemas import VERSION_ORDER
from rosterlake.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

logger = logging.getLogger(__name__)

_SMOOTHINGS = [4.0**power for power in range(-1, 8)]
_SUBSCRIBER_DIGITS = 8

_USER_COLUMNS = ["id", "row_role", "place"]
_BLOCK_KEY = ["cell", "block"]
_USERS_PER_BLOCK = 200_000
# An entry holds the weight of one feature value for one label and takes 24 bytes.
_ENTRIES_PER_SLICE = 1_000_000
_ENTRIES_PER_STEP = 250_000


class PlacePredictions(NamedTuple):
    """Predicted places and the model's accuracy on the holdout set."""

    rows: DataFrame
    accuracy: float | None


def predict_places(versions: DataFrame) -> PlacePredictions:
    """Predict a place for users whose place is unknown, and evaluate on a holdout set.

    Only each user's latest version is used. Users whose id ends in 0, 1 or 2 are held out.
    """
    row_role = (
        when((col("country") == UNKNOWN) | (col("state") == UNKNOWN), "infer")
        .when(col("id").rlike(r"[012]\z"), "check")
        .otherwise("train")
    )
    users = latest(versions, ["id"], VERSION_ORDER).select(
        "id",
        row_role.alias("row_role"),
        struct("country", "state").alias("place"),
        array(*_build_features()).alias("clues"),
    )
    users = storage.materialize(users, "place-clues")
    is_training = col("row_role") == "train"
    predictions = _predict(users.filter(~is_training), *_fit(users.filter(is_training)))
    predictions = storage.materialize(predictions, "proposed-places")

    is_correct = col("label").eqNullSafe(col("place")).cast("int")
    accuracy = (
        predictions.filter(col("row_role") == "check").agg(avg(is_correct)).first()[0]
    )
    logger.info("accuracy of proposed places on held-out users: %s", accuracy)
    rows = predictions.select(
        "id",
        "row_role",
        col("label.country").alias("predicted_country"),
        col("label.state").alias("predicted_state"),
        "confidence",
    )
    return PlacePredictions(rows, accuracy)


def _build_features() -> list[Column]:
    """Return one expression per feature, with the highest-cardinality feature last."""
    digits = regexp_replace("phone", "[^0-9]", "")
    area_code_pattern = rf"([0-9]{{1,3}})[0-9]{{{_SUBSCRIBER_DIGITS}}}\z"
    return [
        concat(length("zipcode"), lit(":"), substring("zipcode", 1, 2)),
        regexp_extract(digits, area_code_pattern, 1),
        lower(trim("lastname")),
    ]


def _fit(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return the label priors and the label counts per feature value.

    Labels are numbered in sort order.
    """
    label = col("place").alias("label")
    prior = F.count("*") / lit(max(training.count(), 1))
    priors = training.groupBy(label).agg(prior.alias("prior")).orderBy("label")
    priors = priors.withColumn("label_no", monotonically_increasing_id())
    priors = storage.materialize(priors, "place-priors")
    # Each collected list is bounded by the number of distinct states in the table.
    feature_counts = (
        training.select(label, posexplode("clues").alias("kind", "clue"))
        .dropna()
        .groupBy("kind", "clue", "label")
        .count()
        .join(priors, "label")
        .groupBy("kind", "clue")
        .agg(
            F.sum("count").alias("users"),
            collect_list(struct("label_no", "prior", "count")).alias("labels"),
        )
    )
    feature_counts = storage.materialize(feature_counts, "place-counts")
    smoothing = col("smoothing")
    leave_one_out_prob = (col("count") - 1 + smoothing * col("prior")) / (
        col("users") - 1 + smoothing
    )
    best_smoothing = (
        feature_counts.select("kind", "users", inline("labels"))
        .withColumn("smoothing", explode(lit(_SMOOTHINGS)))
        .groupBy("kind", "smoothing")
        .agg(F.sum(col("count") * log(leave_one_out_prob)).alias("likelihood"))
        .groupBy("kind")
        .agg(max_by("smoothing", "likelihood").alias("smoothing"))
    )
    return priors, storage.materialize(
        feature_counts.join(best_smoothing, "kind"), "place-model"
    )


def _predict(users: DataFrame, priors: DataFrame, model: DataFrame) -> DataFrame:
    """Return each user's most likely ``label`` and its posterior probability as ``confidence``.

    Feature weights are sent once to each block of users that needs them. A join would replicate
    them for every user, and the next join would shuffle one entry per (user, label) pair.
    """
    users = _assign_blocks(users, model)
    score_cols = {
        "weight": lit(0.0),
        "label_no": lit(0).cast("long"),
        "gained": lit(0.0),
    }
    scored = (
        users.groupBy(*_BLOCK_KEY)
        .cogroup(_get_block_feature_weights(users, model).groupBy(*_BLOCK_KEY))
        .applyInArrow(
            _score_block, users.select(*_USER_COLUMNS).withColumns(score_cols).schema
        )
    )
    # A label never observed with any of the user's feature values keeps its prior as its weight.
    majority_label = priors.agg(F.max(struct(col("prior").alias("weight"), "label_no")))
    top_scored_label = when(col("weight") > 0, struct("weight", "label_no"))
    confidence = F.round(col("best.weight") / (1 + col("gained")), 9).alias(
        "confidence"
    )
    return (
        scored.withColumn("best", greatest(top_scored_label, majority_label.scalar()))
        .select(*_USER_COLUMNS, "best.label_no", confidence)
        .join(priors, "label_no", "left")
        .select(*_USER_COLUMNS, "label", "confidence")
    )


def _assign_blocks(users: DataFrame, model: DataFrame) -> DataFrame:
    """Partition ``users`` into blocks that fit in memory together with their feature weights.

    Each feature's values are hashed into slices. A ``cell`` groups the users that need the same
    slice of every feature. Cells are salted by id into a number of blocks proportional to their
    size, so a frequent feature value does not cause skew.
    """
    entry_counts = model.groupBy("kind").agg(F.sum(size("labels"))).collect()
    slice_ids = [
        pmod(
            xxhash64(col("clues")[feature_idx]),
            lit(math.ceil(count / _ENTRIES_PER_SLICE)),
        )
        for feature_idx, count in sorted(entry_counts)
    ]
    users = users.withColumn("cell", concat_ws("/", *slice_ids))
    block_size = min(
        users.count() // get_shuffle_partitions(users.sparkSession) + 1,
        _USERS_PER_BLOCK,
    )
    block_counts = users.groupBy("cell").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    users = users.join(storage.materialize(block_counts, "place-cells"), "cell")
    return users.withColumn("block", pmod(xxhash64("id"), "blocks")).drop("blocks")


def _get_block_feature_weights(users: DataFrame, model: DataFrame) -> DataFrame:
    """Return each block's known feature values, with their per-label weights as ``evidence``."""

    def to_weight_entry(label: Column) -> Column:
        log_weight = log1p(label["count"] / (col("smoothing") * label["prior"]))
        return label.withField("shift", log_weight).dropFields("count")

    block_features = (
        users.select(*_BLOCK_KEY, posexplode("clues").alias("kind", "clue"))
        .dropna()
        .distinct()
    )
    feature_weights = model.select(
        "kind", "clue", transform("labels", to_weight_entry).alias("evidence")
    )
    return storage.materialize(block_features, "place-block-clues").join(
        feature_weights, ["kind", "clue"]
    )


def _score_block(users: pa.Table, clues: pa.Table) -> pa.Table:
    """Score one block of users, in batches with a bounded number of weight entries."""
    keys = zip(clues["kind"].to_pylist(), clues["clue"].to_pylist())
    row_by_feature = {key: row for row, key in enumerate(keys)}
    feature_weights = clues["evidence"].combine_chunks()
    feature_count = len(users["clues"][0])
    max_entries = pc.max(pc.list_value_length(feature_weights)).as_py() or 1
    batch_size = max(_ENTRIES_PER_STEP // (feature_count * max_entries), 1)
    scored_batches = []
    for batch in users.to_batches(batch_size):
        row_indices = [
            row_by_feature.get(key)
            for features in batch["clues"].to_pylist()
            for key in enumerate(features)
        ]
        batch_weights = feature_weights.take(pa.array(row_indices, pa.int64()))
        user_indices = pc.list_parent_indices(batch_weights).to_numpy() // feature_count
        scores = _aggregate_label_scores(
            user_indices, batch_weights.flatten(), len(batch)
        )
        scored_batches.append(
            pa.table({**{name: batch[name] for name in _USER_COLUMNS}, **scores})
        )
    return pa.concat_tables(scored_batches).combine_chunks()


def _aggregate_label_scores(
    user_indices: np.ndarray, entries: pa.StructArray, user_count: int
) -> dict[str, np.ndarray]:
    """Return each user's maximum ``weight``, its label, and the total gain over the priors.

    ``user_indices`` maps each of the ``entries`` to its user. Users without entries get a weight
    of 0. Ties are broken by the highest label number.
    """
    labels = entries.field("label_no").dictionary_encode()
    pair_keys = user_indices * len(labels.dictionary) + labels.indices.to_numpy()
    _, first_indices, pair_indices = np.unique(
        pair_keys, return_index=True, return_inverse=True
    )
    user_indices = user_indices[first_indices]
    priors = entries.field("prior").to_numpy()[first_indices]
    weights = priors * np.exp(
        np.bincount(pair_indices, entries.field("shift").to_numpy())
    )

    max_weight = np.zeros(user_count)
    total_gain = np.zeros(user_count)
    np.maximum.at(max_weight, user_indices, weights)
    np.add.at(total_gain, user_indices, weights - priors)
    label_no = np.zeros(user_count, np.int64)
    is_best = weights == max_weight[user_indices]
    np.maximum.at(
        label_no,
        user_indices[is_best],
        entries.field("label_no").to_numpy()[first_indices[is_best]],
    )
    return {"weight": max_weight, "label_no": label_no, "gained": total_gain}
