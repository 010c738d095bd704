"""Tests for language identification with error-correcting output codes."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cohortlens.llm import jobs, language
from cohortlens.llm.learning import sample_balanced_by_label
from tests.llm.support import (
    EDGE_CASE_ROWS,
    Corpus,
    assert_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_results_equal


def make_synthetic_language_text(
    language_id: int, seed: int, num_words: int = 30
) -> str:
    """Generate text in a synthetic language with its own set of twelve syllables."""
    syllables = [
        "".join(
            random.Random(100 * language_id + n).choices("bdgklmnprstaeiouéøж", k=2)
        )
        for n in range(12)
    ]
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_synthetic_language_text(n % 9, n), f"l{n % 9}") for n in range(360)
    ]
    invalid_rows = [(None, "no id", "x"), (1000, None, "y"), (1001, "no label", None)]
    return language.train_language_model(
        with_conflicting_columns(
            make_documents(spark, rows + rows[:9] + invalid_rows, lang=pa.string())
        )
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 9, 40])
def test_decoding_corrects_bit_errors_up_to_hamming_distance_limit(languages):
    codewords = language.build_codewords(languages)
    min_distance = (
        (codewords[:, None] != codewords)
        .sum(axis=2)[~np.eye(languages, dtype=bool)]
        .min()
    )
    assert (
        2 * min_distance > codewords.shape[1]
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )
    margins = 3 * codewords
    for row in margins:
        row[
            np.random.default_rng(languages).permutation(len(row))[
                : (min_distance - 1) // 2
            ]
        ] *= -1
    assert language.decode_margins(margins, codewords, np.ones_like(codewords)).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    assert language.decode_margins(margins, codewords, np.ones((2, 2))).argmax() == 1
    assert (
        language.decode_margins(
            margins, codewords, np.array([[1.6, 0.4], [1, 1]])
        ).argmax()
        == 0
    )


def test_identifies_nine_languages_without_truncating_text(spark, model):
    texts = [make_synthetic_language_text(n % 9, 1000 + n) for n in range(90)] + [
        f"{make_synthetic_language_text(0, 0, 300)} {make_synthetic_language_text(5, 0, 30_000)}"
    ]
    rows = language.identify_languages(
        make_documents(spark, enumerate(texts)), model
    ).collect()
    assert model.languages == tuple(f"l{n}" for n in range(9))
    assert [row.lang_pred for row in rows] == [f"l{n % 9}" for n in range(90)] + ["l5"]
    assert not any(row.ambiguous for row in rows)


def test_mixed_language_text_is_ambiguous_near_decision_boundary(spark, model):
    mixed_texts = [
        f"{make_synthetic_language_text(1, 0, num_words)} {make_synthetic_language_text(2, 0, 400 - num_words)}"
        for num_words in range(401)
    ]
    rows = language.identify_languages(
        make_documents(spark, enumerate(mixed_texts)), model
    ).collect()
    ambiguous_ids = [row.doc_id for row in rows if row.ambiguous]
    assert ambiguous_ids and 50 < min(ambiguous_ids) and max(ambiguous_ids) < 350


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus, tmp_path
):
    predicted = jobs.document_languages(spark, corpus.folder)
    true_labels = dict(corpus.rows("SELECT doc_id, lang FROM documents"))
    held_out = [row for row in predicted.collect() if row.held_out]
    assert (
        len(held_out) > 150
        and np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
        > 0.98
    )

    corrupted_lang = when(
        col("doc_id").isin([row.doc_id for row in held_out]), "xx"
    ).otherwise(col("lang"))
    docs = jobs.read_table(spark, corpus.folder, "documents").withColumn(
        "lang", corrupted_lang
    )
    assert_results_equal(
        jobs.document_languages(spark, Corpus.written(tmp_path, documents=docs).folder),
        predicted,
    )


def test_balanced_sample_respects_max_rows_and_keeps_minority_class(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id < 20, 'rare', 'common') AS label"
    )
    label_stats = (
        sample_balanced_by_label(docs, docs, max_rows=100)
        .groupBy("label")
        .agg(count("*"), F.max("weight"))
        .collect()
    )
    (_, common_count, common_weight), rare_stats = sorted(label_stats)
    assert (
        rare_stats == ("rare", 20, 1)
        and 30 < common_count <= 80
        and common_weight == pytest.approx(4980 / 50)
    )
    assert (
        sample_balanced_by_label(
            docs.withColumn("doc_id", lit(3)), docs, max_rows=100
        ).count()
        == 100
    )


def test_handles_edge_cases(spark, model):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    identified = language.identify_languages(with_conflicting_columns(docs), model)
    rows = identified.collect()
    assert [
        row.doc_id for row in rows if row.lang_pred == "und" and row.score == 0
    ] == [1, 2, 3, 2**62]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert_columns_preserved(identified, "score", "lang_pred")
    assert language.identify_languages(make_documents(spark, []), model).collect() == []

    for lang, expected in ((None, ("und", 0, False)), ("only", ("only", 1, False))):
        degenerate_model = language.train_language_model(
            docs.withColumn("lang", lit(lang).cast("string"))
        )
        assert (
            language.identify_languages(docs, degenerate_model).collect()[3][2:]
            == expected
        )
