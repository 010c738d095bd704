"""Tests for the corpus pipeline, per stage and end to end. The password is a dummy value."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import jobs, packing
from cohortlens.llm.secret_scan import SecretScanner
from cohortlens.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    chunks = corpus_pipeline.run(spark, corpus.folder, tmp_path).collect()
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {df.schema for df in stage_outputs} == {
        spark.read.parquet(f"{corpus.folder}/documents.parquet").schema
    }
    non_toxic, identified, deduplicated, redacted = (
        {row.doc_id: row for row in df.collect()} for df in stage_outputs
    )

    toxic_labels = dict(corpus.rows("SELECT doc_id, toxic FROM labels"))
    assert sum(
        (doc_id in non_toxic) == label for doc_id, label in toxic_labels.items()
    ) <= 0.01 * len(toxic_labels)
    assert identified.keys() <= non_toxic.keys() and len(identified) >= 0.99 * len(
        non_toxic
    )
    assert (
        len({row.text for row in deduplicated.values()})
        == len(deduplicated)
        < len({row.text for row in identified.values()})
    )
    assert deduplicated.keys() == redacted.keys() == {chunk.doc_id for chunk in chunks}
    changed_ids = {
        doc_id for doc_id, row in redacted.items() if row != deduplicated[doc_id]
    }
    assert changed_ids and changed_ids == {
        doc_id for doc_id, row in deduplicated.items() if SecretScanner().scan(row.text)
    }
    assert all(
        row.n_chars == len(row.text) and not SecretScanner().scan(row.text)
        for row in redacted.values()
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("toxicity", [1, 2, 3, 4, 4]),
        ("language_id", [4, 4]),
        ("near_dedup", [1, 2, 3, 4]),
        ("secret_scan", [1, 2, 3, 4, 4]),
        ("packing", [1, 2, 3, 4, 4]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    (clean_text,), *_ = corpus.rows(
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality > toxic AND n_chars < 999 ORDER BY doc_id"
    )
    rows = [
        (doc_id, clean_text if doc_id == 4 else text) for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, rows, lang=pa.string(), source=pa.string(), n_chars=pa.int64()
        )
    )
    result = stage(spark, docs, corpus.folder)
    assert (
        sorted(row.doc_id for row in result.collect() if row.doc_id in range(1, 5))
        == ids
    )
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert_columns_preserved(result)
    assert stage(spark, docs.limit(0), corpus.folder).collect() == []


def test_packing_preserves_all_tokens(spark):
    rows = [
        (1, make_random_text(1, 3000)),
        (2, "twice"),
        (2, "twice"),
        (2, "other"),
        (None, "no id"),
        (None, "none"),
        (3, None),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json", None))
    seq_len = jobs.SEQUENCE_TOKENS
    expected = []
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            jobs.END_OF_DOCUMENT,
        ]
        expected += [
            (doc_id, ids[start : start + seq_len])
            for start in range(0, len(ids), seq_len)
        ]
    actual = []
    for row in packing.assemble_sequences(
        corpus_pipeline.pack(spark, make_documents(spark, rows), ""), pad_id=0
    ).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        actual += [
            (doc_id, chunk.tolist()) for doc_id, chunk in zip(row.doc_ids, chunks)
        ]
    assert len(expected) > len(rows) and sorted(actual, key=str) == sorted(
        expected, key=str
    )


def test_redaction_updates_n_chars_only_for_redacted_rows(spark):
    docs = make_documents(
        spark, [(1, "my password=abcdef.", 19), (2, "nothing", 99)], n_chars=pa.int64()
    )
    assert_rows_equal(
        corpus_pipeline.redact_secrets(spark, docs, ""),
        [(1, "my [REDACTED]", 13), (2, "nothing", 99)],
    )
