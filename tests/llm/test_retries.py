"""Tests that results are unchanged when each task fails once after producing partial output."""

import pytest
from pyspark import TaskContext

from rosterlake import storage
from rosterlake.llm import frames, jaccard, packing, repeats, token_files
from rosterlake.llm.queries import tokenizer_path
from rosterlake.llm.ragged import bounded_batches
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import to_multiset, collect_rows


def stored_tokens(docs):
    output_dir = storage.allocate_scratch_folder(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, output_dir, tokenizer_path(), end_id=0)
    return token_files.read_token_files(docs.sparkSession, output_dir)


def packed(docs):
    return packing.pack_documents(docs, tokenizer_path(), end_id=1)


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (token_files, stored_tokens),
        (packing, packed),
        (repeats, repeats.remove_repeats),
        (jaccard, jaccard.near_duplicate_groups),
    ],
)
def test_task_retry_produces_same_rows(spark, monkeypatch, tmp_path, module, job):
    near_duplicates = [
        (doc_id, f"{generate_text(doc_id % 9, 80)} {doc_id}")
        for doc_id in range(100, 160)
    ]
    docs = frames.stage(
        documents(spark, [*make_edge_case_documents(), *near_duplicates]), "docs"
    )
    expected = to_multiset(collect_rows(job(docs)))
    failure_marker = tmp_path / "failed"

    def yield_batches_then_fail_once(*args):
        yield from bounded_batches(*args)
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("a failure made up for the test")

    monkeypatch.setattr(module, "bounded_batches", yield_batches_then_fail_once)
    assert to_multiset(collect_rows(job(docs))) == expected
    assert failure_marker.exists()
