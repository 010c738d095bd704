"""Tests that byte-level BPE matches tiktoken's token ids and round-trips losslessly."""

import hashlib

import pytest
import tiktoken

from cohortlens.llm import byte_bpe, jobs
from cohortlens.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return byte_bpe.tokenizer_from_ranks(ranks)


@pytest.fixture(scope="module")
def independent(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_ids_offsets_and_round_trip(spark, tokenizer, independent, by_word):
    docs = make_documents(
        spark,
        [*EDGE_CASE_ROWS, *enumerate([*make_edge_case_texts(3000), "a" * 20_000])],
    )
    rows = byte_bpe.decode(
        byte_bpe.encode(docs, tokenizer, by_word=by_word), tokenizer
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 3001
    for row in rows:
        text = row.text or ""
        assert row.ids == independent.encode_ordinary(text)
        assert row.decoded == text and row.decoded_bytes == text.encode()
        assert row.starts == independent.decode_with_offsets(row.ids)[1]
        for token, start, end in zip(
            independent.decode_tokens_bytes(row.ids), row.starts, row.ends
        ):
            assert token in text[start:end].encode() and len(
                text[start + 1 : end - 1].encode()
            ) < len(token)


def test_decode_handles_partial_utf8_and_unknown_ids(spark, tokenizer, ranks):
    byte_ids = [ranks[bytes([byte])] for byte in "é".encode()]
    id_lists = [byte_ids, byte_ids[:1], [ranks[b"a"], 10**6], [-1], [None], None]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
            1
        ),
        tokenizer,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "é",
        "�",
        None,
        None,
        None,
        "",
    ]


def test_job_digests_match_reference(spark, corpus, independent):
    expected = []
    for doc_id, text in corpus.rows(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = independent.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(jobs.token_round_trip(spark, corpus.folder), expected)


def test_handles_conflicting_columns_and_empty_input(spark, tokenizer):
    def round_trip(docs):
        return byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer)

    assert_columns_preserved(
        round_trip(with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS[:3]))),
        "ids",
    )
    assert round_trip(make_documents(spark, [])).collect() == []
