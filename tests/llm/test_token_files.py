"""Tests for token ID parity with the tokenizers library and for token file round trips."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm import queries
from rosterlake.llm.encoding import Encoder
from rosterlake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, run_sql
from tests.support import to_multiset, collect_rows

FRAGMENTS = [
    *" \t\n\r'.,-_aZs7é×÷ß中😀  　\x85\x1c\x00",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))


@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_piecewise_encoding_matches_full_text_encoding(encoder, encode, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()), end_id=9)
    assert [token_ids.tolist() for token_ids in encoded.rows()] == [
        [*encode(text), 9] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_path):
    path = Path(tokenizer_path).with_name("word_bpe_49k.json")
    text = "Hello,  World's end"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    encoded = Encoder(path.read_text(encoding="utf-8")).encode(
        pa.array([text, None]), end_id=0
    )
    assert [token_ids.tolist() for token_ids in encoded.rows()] == [[*expected, 0], [0]]


@pytest.mark.parametrize("end_id", [0, 70_000], ids=["16 bits", "32 bits"])
def test_edge_case_documents_round_trip_in_order_with_contiguous_offsets(
    spark, tmp_path, tokenizer_path, encode, end_id
):
    write_token_files(
        documents(spark, make_edge_case_documents()),
        str(tmp_path),
        tokenizer_path,
        end_id,
    )
    stored_rows = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    doc_ids, offsets, lengths, token_buffers = zip(*stored_rows)
    assert doc_ids == (None, None, -5, 1, 2, 3, 4, 5, 6, 6, 7, 7)
    assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
    expected = [
        (doc_id, (*encode(text), end_id))
        for doc_id, text, _ in make_edge_case_documents()
    ]
    assert to_multiset(
        zip(doc_ids, (tuple(np.frombuffer(buffer, "<u4")) for buffer in token_buffers))
    ) == to_multiset(expected)


def test_token_files_can_be_memory_mapped_with_plain_numpy(
    spark, tmp_path, tokenizer_path, encode
):
    rows = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)]
    manifest_df = write_token_files(
        documents(spark, rows[::-1]), str(tmp_path), tokenizer_path, 0
    )
    actual = []
    for part in manifest_df.orderBy("part_no").collect():
        tokens = np.memmap(tmp_path / f"{part.part}.bin", "<u2", "r")
        offsets = np.memmap(tmp_path / f"{part.part}.idx", "<u8", "r").tolist()
        assert (part.doc_base, part.token_base) == (len(actual), sum(map(len, actual)))
        actual += [token_ids.tolist() for token_ids in np.split(tokens, offsets[1:-1])]
    assert actual == [[*encode(text), 0] for _, text in rows]


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer_path
):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, 0)
    (tmp_path / "tokens-000000-lost.bin").write_bytes(b"left by a lost task")
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, 0)


def test_sample_digests_match_token_id_checksums(spark, sample_dir, encode):
    expected, offset = [], 0
    for doc_id, text in run_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    )[1]:
        token_ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(collect_rows(queries.token_file_digests(spark, sample_dir))) == expected
    )
