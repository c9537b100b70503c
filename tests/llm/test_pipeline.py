"""Test the pipeline on a corpus with injected cases. The toxic phrases are invented nonsense."""

import pytest

import corpus_pipeline
from rosterlake.llm import frames
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    whole_documents,
    split_words,
)
from tests.support import to_multiset, collect_rows

PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60), "abc"[doc_id % 3]) for doc_id in range(100, 300)
]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 60)} vile grumpkin", "a")
    for doc_id in range(300, 380)
]
DUPLICATE_DOCS = [(400, CLEAN_DOCS[0][1], "b"), (401, CLEAN_DOCS[1][1] + " more", "b")]
DOCS_WITHOUT_PASSAGE = [
    (doc_id, f"{generate_text(doc_id, 60)} {doc_id}", "c") for doc_id in range(500, 505)
]
DOCS_WITH_PASSAGE = [
    (doc_id, f"{text} {PASSAGE}", source)
    for doc_id, text, source in DOCS_WITHOUT_PASSAGE
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        [
            *make_edge_case_documents(),
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            *DOCS_WITH_PASSAGE,
        ],
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs_df.filter("doc_id BETWEEN 150 AND 360").selectExpr(
        "doc_id", "int(doc_id >= 300)"
    )
    labels_df.toDF("doc_id", "toxic").write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, corpus_dir, encode):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    for name, transform in corpus_pipeline.STAGES:
        docs_df = frames.stage(transform(spark, docs_df, corpus_dir), name)
        stage_outputs.append(docs_df)
    non_toxic_rows, deduplicated_rows, trimmed_rows, mixed_rows = map(
        whole_documents, stage_outputs[:-1]
    )

    assert to_multiset(non_toxic_rows) == to_multiset(
        [*make_edge_case_documents(), *CLEAN_DOCS, *DUPLICATE_DOCS, *DOCS_WITH_PASSAGE]
    )
    assert to_multiset(deduplicated_rows) == to_multiset(
        {*make_edge_case_documents(), *CLEAN_DOCS, *DOCS_WITH_PASSAGE}
    )
    assert to_multiset(trimmed_rows) == to_multiset(
        {*make_edge_case_documents(), *CLEAN_DOCS, *DOCS_WITHOUT_PASSAGE}
    )
    words_before, words_after = (
        sum(len(split_words(row[1])) for row in rows)
        for rows in (trimmed_rows, mixed_rows)
    )
    assert (
        to_multiset(mixed_rows) != to_multiset(trimmed_rows)
        and abs(words_after - words_before) <= 4
    )
    packed_token_count = sum(
        length for (length,) in collect_rows(stage_outputs[-1], "length")
    )
    assert packed_token_count == sum(len(encode(text)) + 1 for _, text, _ in mixed_rows)


def test_empty_corpus_passes_through_all_stages(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{corpus_dir}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
