"""Test chained CLI commands on small synthetic tables. The toxic phrases are invented nonsense."""

import pytest

from rosterlake import cli
from rosterlake.llm.commands import build_parser
from rosterlake.llm.token_files import read_token_files
from tests.llm.corpus import documents, embeddings, generate_text, whole_documents
from tests.support import to_multiset, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a command on a table in ``tmp_path`` and return its output path, ``tmp_path/command``."""

    def run_command(command, table, *options):
        path_args = [
            "--input",
            f"{tmp_path}/{table}",
            "--output",
            f"{tmp_path}/{command}",
        ]
        cli.run(spark, build_parser().parse_args([command, *path_args, *options]))
        return path_args[-1]

    return run_command


def test_documents_are_cleaned_mixed_and_tokenized(
    spark, tmp_path, run, tokenizer_path, encode
):
    clean_rows = [
        (doc_id, generate_text(doc_id, 60), "ab"[doc_id % 2]) for doc_id in range(100)
    ]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 60)} vile grumpkin", "a")
        for doc_id in range(100, 160)
    ]
    shared_passage_rows = [
        (200 + n, f"{generate_text(200 + n, 60)}{n}{generate_text('quote', 60)}", "b")
        for n in (1, 2)
    ]
    docs_df = documents(
        spark,
        [*clean_rows, *toxic_rows, *shared_passage_rows, (300, clean_rows[0][1], "a")],
    )
    docs_df.write.parquet(f"{tmp_path}/docs")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id BETWEEN 100 AND 159) AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels")

    run("drop-toxic", "docs", "--labels", f"{tmp_path}/labels")
    run("drop-near-duplicates", "drop-toxic")
    repeats_df = spark.read.parquet(run("list-repeats", "drop-near-duplicates"))
    assert sorted(collect_rows(repeats_df, "doc_id")) == [(201,), (202,)]
    run("remove-repeats", "drop-near-duplicates")
    mixed_path = run(
        "mix-sources", "remove-repeats", "--weights", "a=1", "--max-epochs", "2"
    )
    assert to_multiset(whole_documents(spark.read.parquet(mixed_path))) == to_multiset(
        clean_rows[::2] * 2
    )

    expected_token_count = 2 * sum(
        len(encode(text)) + 1 for _, text, _ in clean_rows[::2]
    )
    tokenizer_args = "--tokenizer", tokenizer_path, "--end-id", "0"
    packed_df = spark.read.parquet(run("pack", "mix-sources", *tokenizer_args))
    assert sum(sum(row.lengths) for row in packed_df.collect()) == expected_token_count
    tokens_df = read_token_files(
        spark, run("write-tokens", "mix-sources", *tokenizer_args)
    )
    assert sum(row.n_tokens for row in tokens_df.collect()) == expected_token_count


def test_detects_license_in_extracted_page_text(spark, tmp_path, run):
    article = f"<article><p>{generate_text('page', 40)}.<p>Released under the MIT License.</article>"
    html = f"{article}<footer>All rights reserved.</footer>"
    spark.createDataFrame([(1, html)], "doc_id long, html string").write.parquet(
        f"{tmp_path}/web"
    )
    run("extract-text", "web")
    matches_df = spark.read.parquet(run("scan-licenses", "extract-text"))
    assert collect_rows(matches_df, "doc_id", "license") == [(1, "MIT")]


def test_saved_index_is_searchable_and_cannot_be_overwritten(spark, tmp_path, run):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.125], 0), (3, [0.0, 1.0], 0)]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/vectors")
    groups_df = spark.read.parquet(
        run("group-embeddings", "vectors", "--threshold", "0.9")
    )
    assert sorted(collect_rows(groups_df, "vec_id", "component_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]

    index_path = run("index-embeddings", "vectors")
    with pytest.raises(FileExistsError):
        run("index-embeddings", "vectors")
    results_path = run(
        "search-embeddings", "vectors", "--index", index_path, "--count", "1"
    )
    neighbours = collect_rows(spark.read.parquet(results_path), "query_id", "vec_id")
    assert sorted(neighbours) == [(1, 2), (2, 1), (3, 2)]
