"""Tests that winnowing matches the reference algorithm and satisfies its detection guarantee."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortlens.llm import winnowing
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.plans import get_formatted_plan

UINT64_MASK = 2**64 - 1


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | (value & UINT64_MASK) >> 64 - bits) & UINT64_MASK


@pytest.mark.parametrize("window", [1, 4, 6])
def test_selects_rightmost_minimum_of_each_window(spark, window):
    rng = random.Random(window)
    hash_lists = [
        [rng.randint(-3, 3) << 40 for _ in range(size)]
        for size in [0, 1, 3, 4, 5, 60, 60, 60]
    ]
    hashes_df = spark.createDataFrame(
        [(hashes,) for hashes in hash_lists], "hashes array<bigint>"
    )
    for hashes, (fingerprint,) in zip(
        hash_lists, hashes_df.select(winnowing.winnow(col("hashes"), window)).collect()
    ):
        windows = [
            range(start, len(hashes))[:window]
            for start in range(max(len(hashes) - window + 1, bool(hashes)))
        ]
        expected_positions = {
            min(reversed(positions), key=hashes.__getitem__) for positions in windows
        }
        assert fingerprint == [
            (hashes[position], position) for position in sorted(expected_positions)
        ]


def test_ngram_hashes_satisfy_rolling_hash_recurrence(spark):
    tokens = [random.Random(n).getrandbits(64) - 2**63 for n in range(30)]
    ngram_size = 5
    tokens_df = spark.createDataFrame([(tokens,)], "tokens array<bigint>")
    hashes = tokens_df.select(
        winnowing.rolling_hashes(col("tokens"), ngram_size)
    ).first()[0]
    assert len(hashes) == 26
    for i in range(25):
        assert (
            hashes[i + 1] & UINT64_MASK
            == rotate_left(hashes[i], 1)
            ^ rotate_left(tokens[i], ngram_size)
            ^ tokens[i + ngram_size] & UINT64_MASK
        )


def test_locates_eight_word_overlaps_and_ignores_two_word_overlaps(spark):
    cases = [(seed, num_words) for seed in range(100) for num_words in (2, 8)]
    texts = [
        f"{make_random_text(1000 * side + seed, 10 * side)} {make_random_text(seed, num_words)} {make_random_text(5000 * side + seed, 20)}"
        for seed, num_words in cases
        for side in (1, 2)
    ]
    fingerprints = [
        dict(row.fingerprint)
        for row in winnowing.add_fingerprints(
            make_documents(spark, enumerate(texts))
        ).collect()
    ]
    for (_, num_words), left, right in zip(
        cases, fingerprints[::2], fingerprints[1::2]
    ):
        shared_hashes = left.keys() & right.keys()
        assert bool(shared_hashes) == (num_words == 8)
        assert all(
            10 <= left[hash_value] <= 15 and right[hash_value] == left[hash_value] + 10
            for hash_value in shared_hashes
        )


def test_similarity_ignores_case_and_whitespace_and_decreases_with_edits(spark):
    text = make_random_text(1, 400)
    other_texts = [
        text.upper().replace(" ", ",\n"),
        f"{text[: len(text) // 2]} {make_random_text(2, 200)}",
        make_random_text(3, 400),
        None,
    ]
    similarity = winnowing.jaccard_similarity(
        winnowing.fingerprint(lit(text)), winnowing.fingerprint(col("text"))
    )
    reformatted_score, partial_score, unrelated_score, null_score = (
        row[0]
        for row in make_documents(spark, enumerate(other_texts))
        .select(similarity)
        .collect()
    )
    assert (reformatted_score, unrelated_score, null_score) == (
        1,
        0,
        0,
    ) and 0.2 < partial_score < 0.5


@pytest.mark.parametrize(
    "token",
    [winnowing.WORD_PATTERN, winnowing.CHARACTER_PATTERN],
    ids=["words", "characters"],
)
def test_fingerprints_distinguish_emoji_symbols_and_combining_marks_but_ignore_punctuation(
    spark, token
):
    dissimilar_pairs = [
        ("😀 🎉 🚀", "🐍 🍕 🌧"),
        ("दिल मिल", "दाल माल"),
        ("5 €", "5 £"),
        ("x ≤ y", "x ≥ y"),
        ("x²", "x³"),
    ]
    pairs_df = spark.createDataFrame(
        [*dissimilar_pairs, ("«one» two — three", "one two three")],
        "one string, other string",
    )
    fingerprints = (
        winnowing.fingerprint(col(column), token=token) for column in pairs_df.columns
    )
    assert [
        row[0]
        for row in pairs_df.select(
            winnowing.jaccard_similarity(*fingerprints)
        ).collect()
    ] == [0] * len(dissimilar_pairs) + [1]


def test_supports_character_level_tokens(spark):
    docs_df = make_documents(
        spark, [(1, "A do run run run, a do run run"), (2, "adorunrunrunadorunrun")]
    )
    left, right = winnowing.add_fingerprints(
        docs_df, 5, 4, winnowing.CHARACTER_PATTERN
    ).collect()
    assert left.fingerprint == right.fingerprint and len(left.fingerprint) >= 4


def test_handles_edge_case_rows(spark):
    fingerprinted_df = winnowing.add_fingerprints(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    fingerprints = [row.fingerprint for row in fingerprinted_df.collect()]
    assert (
        fingerprints[:3] == [[], [], []]
        and fingerprints[3] == fingerprints[4]
        and len(fingerprints[8]) == 1
    )
    assert fingerprints[9][-1].position > 39_990
    assert_columns_preserved(fingerprinted_df, "fingerprint")
    assert (
        fingerprinted_df.agg(
            F.min(winnowing.jaccard_similarity(col("fingerprint"), col("fingerprint")))
        ).first()[0]
        == 1
    )
    assert winnowing.add_fingerprints(make_documents(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, corpus):
    plan = get_formatted_plan(
        winnowing.add_fingerprints(
            spark.read.parquet(f"{corpus.folder}/documents.parquet")
        )
    )
    assert "Python" not in plan and "Exchange" not in plan
