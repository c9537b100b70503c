"""Score texts for toxicity with a sparse linear model over hashed word n-grams and skip-grams.

The model is trained on a bounded sample of labelled texts. It has few nonzero weights, so it can be
broadcast, and scoring takes a single pass over the corpus without a shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from rosterlake.llm import frames, ftrl
from rosterlake.llm.hashing import combine_hashes, hash_strings, split_words
from rosterlake.llm.ragged import Ragged, bounded_batches, run_start_mask

_BATCH_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that a sample of very short texts is also bounded.
_ROW_BYTES = 64
# Distances between paired words: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these lengths are also features, so the model generalizes to inflected forms.
_STEM_LENGTHS = (4, 5, 6)
_LENGTH_NORM_EXPONENT = 0.25
_TYPICAL_WORDS = 100
_NON_ASCII_PUNCTUATION = "¡¿«»‘’‚“”„–—…"
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training on up to roughly ``sample_bytes`` of labelled text.

    ``min_texts`` is a feature's minimum document frequency in the sample. Only the top
    ``max_weights`` weights by magnitude are kept, which limits the broadcast size.
    """

    sample_bytes: int = 24 * 2**20
    min_texts: int = 2
    max_weights: int = 2**20
    optimizer: ftrl.FtrlSettings = ftrl.FtrlSettings()


class ToxicityModel(NamedTuple):
    """Sorted 32-bit feature hashes, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def extract_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the sorted, distinct 32-bit feature hashes of each text, and their values.

    Each value is the square root of the feature's count, normalized for text length.
    """
    lowercased = Ragged.of(pc.utf8_lower(texts))
    normalized = Ragged(
        _PUNCTUATION_TO_SPACE[lowercased.values], lowercased.bounds
    ).to_binary()
    words, vocabulary = split_words(
        normalized.view(pa.string()), _NON_ASCII_PUNCTUATION
    )
    stems = (
        pc.utf8_slice_codeunits(vocabulary, 0, n).dictionary_encode()
        for n in _STEM_LENGTHS
    )
    word_hashes = hash_strings(vocabulary)[words.values]
    text_indices = words.owners()

    # One row of feature hashes per word. Hash 0 marks a missing feature.
    hash_matrix = np.zeros(
        (len(word_hashes), 1 + len(_STEM_LENGTHS) + len(_PAIR_DISTANCES)), np.uint32
    )
    columns = iter(hash_matrix.T)
    next(columns)[:] = word_hashes
    for length, stem in zip(_STEM_LENGTHS, stems):
        stem_hashes = combine_hashes(
            hash_strings(stem.dictionary), np.uint64(length)
        ).astype(np.uint32)
        stem_hashes *= pc.utf8_length(stem.dictionary).to_numpy() == length
        next(columns)[:] = stem_hashes[stem.indices.to_numpy()][words.values]
    for distance in _PAIR_DISTANCES:
        pair_hashes = combine_hashes(
            word_hashes[:-distance] + np.uint64(distance), word_hashes[distance:]
        )
        next(columns)[:-distance] = pair_hashes * (
            text_indices[:-distance] == text_indices[distance:]
        )

    raw_features = Ragged(hash_matrix.ravel(), words.bounds * hash_matrix.shape[1])
    for row in raw_features.rows():
        row.sort()
    is_run_start = np.append(run_start_mask(raw_features.values), True)
    is_run_start[raw_features.bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    is_present = raw_features.values[run_starts[:-1]] != 0
    run_starts, counts = run_starts[:-1][is_present], np.diff(run_starts)[
        is_present
    ].astype(np.float32)
    features = Ragged(
        raw_features.values[run_starts],
        np.searchsorted(run_starts, raw_features.bounds),
    )
    length_norm = (1 + words.lengths / _TYPICAL_WORDS).astype(
        np.float32
    ) ** -_LENGTH_NORM_EXPONENT
    return features, np.sqrt(counts) * np.repeat(length_norm, features.lengths)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on ``text`` in ``docs`` and ``toxic`` (0 or 1) in ``labels``, joined on ``doc_id``.

    Null ids and labels are skipped, and an id with conflicting labels is treated as toxic. Null
    texts are treated as empty, and (text, label) pairs are deduplicated. If there is no labelled
    text, the model scores everything as 0.
    """
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    texts = frames.select_texts(docs)
    # Sample deterministically by text hash, so that reruns and retries produce the same model.
    sample_key = shiftrightunsigned(xxhash64("text"), 12) / 2**52
    row_bytes = octet_length("text") + _ROW_BYTES
    weights = texts.select("doc_id", row_bytes.alias("bytes")).join(
        labels.dropna(), "doc_id"
    )
    fraction = training.sample_bytes / (weights.agg(F.sum("bytes")).first()[0] or 1)
    sample = (
        texts.filter(sample_key < fraction)
        .join(labels.dropna(), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    sorted_sample = sample.repartition(1).sortWithinPartitions(sample_key, "toxic")
    fitted = sorted_sample.mapInArrow(
        partial(_fit_sample, training), "feature long, weight double"
    ).toArrow()
    if not len(fitted):
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -np.inf)
    weights = fitted["weight"].to_numpy()
    return ToxicityModel(
        fitted["feature"][:-1].to_numpy().astype("u4"), weights[:-1], weights[-1]
    )


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Return the probability that a whole text is toxic. Null and empty texts use only the bias."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = bounded_batches(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        scores = [
            score_texts(batch["text"], ToxicityModel(*broadcast_model.value))
            for batch in batches
        ]
        return pa.array(np.concatenate(scores or [[]]))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``. Other columns pass through unscored."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Compute toxicity scores for a batch of texts."""
    feature_indices, values = _extract_known_features(texts, model.features)
    margins = np.bincount(
        feature_indices.owners(),
        model.weights[feature_indices.values] * values,
        len(texts),
    )
    return ftrl.sigmoid(margins + model.bias)


def _fit_sample(
    training: TrainingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on the sample and yield the weights. The last row is the bias, with a null feature."""
    batches = list(bounded_batches(batches, "text", _BATCH_BYTES))
    if not batches:
        return
    hashes = np.concatenate(
        [extract_features(batch["text"])[0].values for batch in batches]
    )
    hashes.sort()
    shifted_hashes = hashes[training.min_texts - 1 :]
    hashes = shifted_hashes[shifted_hashes == hashes[: len(shifted_hashes)]]
    vocabulary = hashes[run_start_mask(hashes)]

    examples = []
    for batch in batches:
        feature_indices, values = _extract_known_features(batch["text"], vocabulary)
        rows = feature_indices.rows(), Ragged(values, feature_indices.bounds).rows()
        examples += map(ftrl.Example, *rows, batch["toxic"].to_pylist())
    weights, bias = ftrl.fit(examples, len(vocabulary), training.optimizer)

    top_indices = np.flatnonzero(weights)
    top_indices = np.sort(
        top_indices[np.argsort(-np.abs(weights[top_indices]))[: training.max_weights]]
    )
    features = pa.array([*vocabulary[top_indices].tolist(), None], pa.int64())
    yield pa.record_batch(
        {"feature": features, "weight": np.append(weights[top_indices], bias)}
    )


def _extract_known_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Like :func:`extract_features`, but return only known features, as ``vocabulary`` indices."""
    features, values = extract_features(texts)
    # Prefilter on the leading hash bits to reject most unknown features before the binary search.
    prefix_filter = np.zeros(2**20, bool)
    prefix_filter[vocabulary >> 12] = True
    candidates = np.flatnonzero(prefix_filter.take(features.values >> 12))
    vocab_indices = np.searchsorted(vocabulary, features.values[candidates])
    is_match = (
        vocabulary.take(vocab_indices, mode="clip") == features.values[candidates]
    )
    bounds = np.searchsorted(candidates[is_match], features.bounds)
    return (
        Ragged(vocab_indices[is_match].astype(np.int32), bounds),
        values[candidates[is_match]],
    )
