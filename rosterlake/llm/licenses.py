"""Detect license notices in documents using only built-in DataFrame functions.

A notice is a small part of a document, so whole-document signatures would miss it. Instead, each
text is split into short sliding windows of shingles, and template windows are indexed at every
offset. A MinHash band collision yields a candidate template and its estimated start position. Each
candidate is then verified by exact containment: the fraction of the template's shingles that occur
in the text around that position.
"""

import math
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from rosterlake.llm import frames
from rosterlake.llm.frames import ROW_KEY, stage
from rosterlake.operators.latest import latest
from rosterlake.operators.narrowing import prefilter_by_keys

# Broadcast the templates up to this total word count, which caps their index at about 100 MB.
MAX_BROADCAST_WORDS = 40_000

_WORD = r"[\p{L}\p{N}]+"
_HASH_BITS = 31
_HASH_MASK = 2**_HASH_BITS - 1


@dataclass(frozen=True)
class LicenseScanSettings:
    """Match threshold and MinHash LSH parameters for the license scan.

    A template matches if a text span contains at least ``min_containment`` of its shingles.

    Windows contain ``window`` shingles and start every ``stride`` shingles. Each band has
    ``band_rows`` hashes, and the band count is chosen so that two windows with Jaccard similarity
    ``window_similarity`` fail to collide with probability at most ``miss_probability``. With the
    defaults, any four consecutive template words, or an entire three-word template, reach that
    similarity in some window.
    """

    min_containment: float = 0.8
    shingle_words: int = 2
    window: int = 4
    stride: int = 2
    window_similarity: float = 0.5
    band_rows: int = 2
    miss_probability: float = 0.001

    def __post_init__(self):
        if (
            not 1 <= self.stride < self.window
            or min(self.shingle_words, self.band_rows) < 1
        ):
            raise ValueError(
                "windows must overlap, and shingles and bands must not be empty"
            )
        if not (0 < self.window_similarity < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "window_similarity and miss_probability must lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """Minimum number of bands for a false negative rate of at most ``miss_probability``."""
        band_miss_probability = 1 - self.window_similarity**self.band_rows
        return math.ceil(math.log(self.miss_probability, band_miss_probability))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    settings: LicenseScanSettings = LicenseScanSettings(),
) -> DataFrame:
    """Match documents against each template's ``text`` and report its ``license``.

    Returns one row per ``doc_id`` and ``license``, with the ``containment`` and zero-based start
    ``word`` of the best match, breaking ties by earliest position. When matches mostly overlap, only
    the best are kept, so a notice is not also attributed to a license with near-identical wording.
    Case, punctuation and line breaks are ignored. Null or empty documents and templates never match.
    Null ids are kept, rows with the same id and text count once, and other columns are ignored.
    """
    templates = templates.select("license", _words().alias("words")).distinct()
    templates = templates.select(
        monotonically_increasing_id().alias("template"),
        "license",
        "words",
        (size("words") - settings.shingle_words + 1).alias("length"),
    )
    templates = stage(templates.filter("length > 0"), "license-templates")
    can_broadcast = (
        templates.agg(F.sum(size("words"))).first()[0] or 0
    ) <= MAX_BROADCAST_WORDS

    texts = frames.with_row_key(frames.select_texts(docs))
    windows = _build_text_windows(texts, settings)
    index = _build_template_index(templates, settings)
    template_shingles = array_distinct(_build_shingles(col("words"), settings)).alias(
        "wanted"
    )
    templates = templates.select("template", "license", template_shingles)
    if can_broadcast:
        index = broadcast(index)
        templates = broadcast(templates)
    else:
        # Nearly all band keys in a corpus match no template, so drop them before the shuffle join.
        index = stage(index, "license-index")
        windows = prefilter_by_keys(windows, index, ["key"])
    candidates = stage(_retrieve_candidates(windows, index, settings), "license-hits")
    return _select_best_matches(
        _verify_candidates(texts, candidates, templates, settings)
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0)


def _build_shingles(
    words: Column, settings: LicenseScanSettings, combine=lambda *w: concat_ws(" ", *w)
) -> Column:
    """Build an ordered array of shingles from an array of words."""
    start_words = F.slice(
        words, 1, greatest(size(words) - settings.shingle_words + 1, lit(0))
    )
    return transform(
        start_words,
        lambda word, i: combine(
            word, *(words[i + n] for n in range(1, settings.shingle_words))
        ),
    )


def _with_band_keys(
    df: DataFrame, starts: Column, settings: LicenseScanSettings
) -> DataFrame:
    """Explode ``hashes`` into one row per ``window`` and band ``key``, with start offset ``at``."""
    rng = Random(0)
    multipliers = [
        struct(
            *(
                lit(rng.getrandbits(31) | 1).alias(f"m{n}")
                for n in range(settings.band_rows)
            )
        )
        for _ in range(settings.bands)
    ]
    window = F.slice("hashes", col("at") + 1, settings.window)
    windows = (
        df.withColumn("at", explode(starts)).withColumn("window", window).drop("hashes")
    )
    banded = windows.select("*", inline(array(*multipliers)))
    # Multiplying by an odd number permutes the hashes. Hashes past the end of the text are null.
    window_hashes = [get("window", n) for n in range(settings.window)]
    minhashes = [
        least(
            *((value * col(f"m{n}")).bitwiseAND(_HASH_MASK) for value in window_hashes)
        )
        for n in range(settings.band_rows)
    ]
    return banded.select(*windows.columns, xxhash64(*minhashes).alias("key"))


def _hash_shingles(settings: LicenseScanSettings) -> Column:
    hashed = _build_shingles(
        col("words"), settings, lambda *w: xxhash64(*w).bitwiseAND(_HASH_MASK)
    )
    return hashed.alias("hashes")


def _build_template_index(
    templates: DataFrame, settings: LicenseScanSettings
) -> DataFrame:
    starts = sequence(lit(0), greatest(size("hashes") - settings.window, lit(0)))
    keyed = _with_band_keys(
        templates.select("template", "length", _hash_shingles(settings)),
        starts,
        settings,
    )
    return keyed.withColumnsRenamed({"at": "offset", "window": "known"})


def _build_text_windows(texts: DataFrame, settings: LicenseScanSettings) -> DataFrame:
    hashed = texts.select(*ROW_KEY, _words().alias("words")).select(
        *ROW_KEY, _hash_shingles(settings)
    )
    starts = sequence(
        lit(0), greatest(size("hashes") - 1, lit(0)), lit(settings.stride)
    )
    return _with_band_keys(hashed, starts, settings)


def _retrieve_candidates(
    windows: DataFrame, index: DataFrame, settings: LicenseScanSettings
) -> DataFrame:
    """Join on band keys and return each candidate's row key, ``template`` and start ``word``."""
    intersection_size = size(array_intersect("window", "known"))
    union_size = size(array_union("window", "known"))
    return (
        windows.join(index, "key")
        .filter(intersection_size >= settings.window_similarity * union_size)
        .select(
            *ROW_KEY, "template", "length", (col("at") - col("offset")).alias("word")
        )
        .distinct()
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    templates: DataFrame,
    settings: LicenseScanSettings,
) -> DataFrame:
    """Keep candidates whose span, padded by 25% on each side, meets ``min_containment``."""
    candidate = struct("template", "length", "word")
    candidates_by_doc = candidates.groupBy(*ROW_KEY).agg(
        collect_list(candidate).alias("hits")
    )
    padding = ceil(col("length") / 4).cast("int")
    start = greatest(col("word") - padding, lit(0))
    end = col("word") + col("length") + padding + settings.shingle_words - 1
    spans = (
        prefilter_by_keys(texts, candidates, ROW_KEY)
        .join(candidates_by_doc, ROW_KEY)
        .select(*ROW_KEY, "doc_id", "hits", _words().alias("words"))
        .select(*ROW_KEY, "doc_id", "words", inline("hits"))
        .withColumn("words", F.slice("words", start + 1, end - start))
        .withColumn("around", _build_shingles(col("words"), settings))
        .join(templates, "template")
    )
    containment = size(array_intersect("wanted", "around")) / size("wanted")
    word_offset = greatest("word", lit(0)).cast("long").alias("word")
    scored = spans.select(
        *ROW_KEY,
        "doc_id",
        "license",
        containment.alias("containment"),
        "length",
        word_offset,
    )
    return scored.filter(col("containment") >= settings.min_containment)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best_per_license = latest(
        matches.withColumn("earliness", -col("word")),
        [*ROW_KEY, "license"],
        ["containment", "length", "earliness"],
    )
    # The collected list is bounded: a document has at most one entry per license.
    doc_matches = collect_list(
        struct("license", "containment", "length", "word")
    ).alias("found")

    def is_better_overlapping_match(other: Column) -> Column:
        end = least(other["word"] + other["length"], col("word") + col("length"))
        overlaps = 2 * (end - greatest(other["word"], "word")) > col("length")
        return overlaps & (other["containment"] > col("containment"))

    return (
        best_per_license.groupBy(*ROW_KEY, "doc_id")
        .agg(doc_matches)
        .select("doc_id", "found", inline("found"))
        .filter(~exists("found", is_better_overlapping_match))
        .select("doc_id", "license", "containment", "word")
    )
