"""Predefined queries that run the corpus operators on a data directory with production settings.

Each query takes ``(spark, data_dir)``. Output files go to a new scratch directory, and the
tokenizer is loaded from the directory in the ``TOKENIZER_DIR`` environment variable. Queries that
can be expressed in plain SQL are followed by a ``*_SQL`` constant with a DuckDB reference
implementation, which the tests compare against.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from rosterlake import storage
from rosterlake.llm import (
    embedding_dedup,
    extraction,
    jaccard,
    licenses,
    mixing,
    neighbours,
    packing,
    repeats,
    token_files,
    toxicity,
)
from rosterlake.llm.license_notices import load_common_notices
from rosterlake.sources.datasets import dataset_path

MIXTURE = mixing.Mixture(weights=(5, 2, 1), share=1.0, max_epochs=3)
TOXICITY_THRESHOLD = 0.3

_TOKENIZER_FILE = "byte_bpe_50k.json"

_VALID_VECTORS_SQL = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector, len(embedding) AS dims FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0"""
_TRANSITIVE_CLOSURE_SQL = """reached AS (
    FROM links
    UNION SELECT reached.node, links.other FROM reached JOIN links ON reached.other = links.node)"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(dataset_path(data_dir, table_name))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the byte-level tokenizer definition used by the queries."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = storage.allocate_scratch_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, output_dir, tokenizer_path(), end_id=0)
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's repeated spans of 200 bytes or more and hash the remaining text."""
    spans_df = repeats.find_repeated_spans(read_table(spark, data_dir, "documents"))
    return spans_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_BYTES_SQL = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes
                   FROM documents),
    windows AS (SELECT doc_id, start
                FROM (SELECT doc_id, data, unnest(range(n_bytes - 199)) AS start FROM texts)
                QUALIFY count(*) OVER (PARTITION BY md5(data[start + 1 : start + 200])) > 1),
    gaps AS (SELECT doc_id, start, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS gap
             FROM windows QUALIFY gap IS NULL OR gap < start),
    heads AS (SELECT doc_id, count(*) AS spans,
                     string_agg(hex(data[coalesce(gap, 0) + 1 : start]), '' ORDER BY start) AS head
              FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id),
    tails AS (SELECT doc_id, max(start) + 200 AS tail FROM windows GROUP BY doc_id)
    SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed,
           coalesce(spans, 0) AS n_spans, sha256(kept) AS kept_sha256
    FROM (SELECT *, unhex(concat(head, hex(data[coalesce(tail, 0) + 1 : n_bytes]))) AS kept
          FROM texts LEFT JOIN heads USING (doc_id) LEFT JOIN tails USING (doc_id))
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours for each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return neighbours.search_index(
        neighbours.build_index(embeddings), queries, count=20
    )


# The search is approximate, so this query provides the ground truth for measuring recall.
EXACT_NEIGHBOURS_SQL = f"""
    WITH usable AS ({_VALID_VECTORS_SQL})
    SELECT a.vec_id AS query_id, b.vec_id, list_inner_product(a.vector, b.vector) AS score
    FROM usable a JOIN usable b ON a.dims = b.dims AND a.vec_id <> b.vec_id
    WHERE a.vec_id % 20 = 0
    QUALIFY row_number() OVER (PARTITION BY a.vec_id ORDER BY score DESC, b.vec_id) <= 20
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    model = extraction.train_extractor(extraction.generate_training_pages(spark))
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", extraction.extract_main_text(model).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for common license notices."""
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), load_common_notices(spark)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words each document contributes to a mix with source weights cycling 5, 2, 1."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


DOCUMENT_GROUPS_SQL = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
               coalesce(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), []) AS words
        FROM documents),
    sets AS (
        SELECT doc_id, list_distinct(list_transform(
                   range(greatest(len(words) - 4, least(len(words), 1))),
                   lambda n: array_to_string(words[n + 1 : n + 5], ' '))) AS shingles
        FROM worded),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS node, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    {_TRANSITIVE_CLOSURE_SQL}
    SELECT doc_id, len(shingles) AS n_shingles, least(doc_id, min(other)) AS component_id
    FROM sets LEFT JOIN reached ON node = doc_id GROUP BY doc_id, n_shingles
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token training sequences."""
    return pack_and_digest(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% ``held_out`` labels."""
    score = toxicity.toxicity_score(spark, fit_toxicity_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group at cosine similarity >= 0.93 within a label."""
    return embedding_dedup.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.93
    )


EMBEDDING_GROUPS_SQL = f"""
    WITH RECURSIVE usable AS ({_VALID_VECTORS_SQL}),
    links AS (
        SELECT a.vec_id AS node, b.vec_id AS other FROM usable a JOIN usable b USING (label, dims)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
    {_TRANSITIVE_CLOSURE_SQL}
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
           least(vec_id, min(other)) AS component_id, vec_id = component_id AS kept
    FROM embeddings LEFT JOIN reached ON node = vec_id GROUP BY vec_id
"""


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents whose labels are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )


def pack_and_digest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each piece with its token ids and their CRC32 checksum."""
    pieces = packing.pack_documents(docs, tokenizer_path(), end_id=1)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
