"""Small synthetic corpora and reference implementations of steps shared by several operators."""

import re
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, FloatType

from rosterlake.schemas import INT, LONG, STRING, schema_of
from tests.support import to_multiset, make_df, collect_rows

DOCUMENT_SCHEMA = schema_of(doc_id=LONG, text=STRING, source=STRING)
EMBEDDING_SCHEMA = schema_of(vec_id=LONG, embedding=ArrayType(FloatType()), label=INT)
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]

# Names the operators use for output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "size start length score copies left root node dims rank words component_id "
    "_0 _doc_no _doc_hash _source _spans _bytes _copy _words a.b"
).split()


def generate_text(seed, num_words, vocab_size=5_000):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_documents():
    """Return rows with nulls, blank, long and non-ASCII text, and duplicate rows and IDs."""
    return [
        (-5, generate_text("negative", 70), "web"),
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n", "books"),
        (4, generate_text("long", 40_000), "books"),
        (5, "Größe 中文 😀 <|endoftext|>\x00", ""),
        (6, generate_text("twice", 80), None),
        (6, generate_text("twice", 80), None),
        (7, generate_text("one id", 60), "web"),
        (7, generate_text("two texts", 60), "web"),
        (None, generate_text("no id", 50), "web"),
        (None, None, None),
    ]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding conflicting columns."""
    return with_conflicting_columns(
        make_df(
            spark,
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows],
            DOCUMENT_SCHEMA,
        )
    )


def embeddings(spark, rows):
    """Build a DataFrame from ``(vec_id, embedding[, label])`` rows, adding conflicting columns."""
    return with_conflicting_columns(
        make_df(
            spark,
            [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows],
            EMBEDDING_SCHEMA,
        )
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def whole_documents(result):
    """Collect ``(doc_id, text, source)`` rows, asserting that the other columns are unchanged."""
    rows = collect_rows(result)
    assert result.columns == [*DOCUMENT_SCHEMA.names, *CONFLICTING_COLUMN_NAMES]
    assert all(list(row[3:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return [row[:3] for row in rows]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_component_ids(ids, edges):
    """Return the minimum ID in each node's connected component. Edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert result.columns == columns
    assert to_multiset(collect_rows(result)) == to_multiset(expected)
