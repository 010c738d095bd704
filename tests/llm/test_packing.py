"""Tests that cutting-stock sequence packing places every token exactly once with low padding."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import cutting_stock, jobs, packing
from cohortlens.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_results_equal
from tests.support.plans import assert_distributed, get_formatted_plan


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


def count_sequences(chunks, capacity: int) -> int:
    """Return the number of sequences, asserting that IDs and offsets are contiguous and no sequence exceeds the capacity."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 10) | st.integers(1, 10**11), max_size=25
    )
)
def test_patterns_cover_histogram_exactly(histogram):
    packed_counts = Counter()
    for items, num_bins in cutting_stock.plan_patterns(histogram, 40):
        assert (
            num_bins > 0
            and sum(length * count for length, count in items.items()) <= 40
        )
        packed_counts.update(
            {length: count * num_bins for length, count in items.items()}
        )
    assert packed_counts == histogram


@pytest.mark.parametrize("seed", range(10))
def test_lp_relaxation_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(4, 15), 3, replace=False))
    demand = rng.integers(1, 100, 3)
    patterns = [
        pattern
        for pattern in product(range(6), repeat=3)
        if 0 < lengths @ pattern <= 20
    ]
    bases = (np.array(basis).T for basis in combinations(patterns, 3))
    solutions = (
        np.linalg.solve(basis, demand)
        for basis in bases
        if abs(np.linalg.det(basis)) > 0.5
    )
    optimum = min(solution.sum() for solution in solutions if solution.min() > -1e-9)
    assert cutting_stock.solve_lp_relaxation(lengths, demand, 20, gap=0)[
        1
    ].sum() == pytest.approx(optimum)


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    patterns = cutting_stock.plan_patterns({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
    assert sum(pattern.bins for pattern in patterns) == 900


def test_job_packs_every_token_once_with_low_padding(
    spark, corpus, tokenizer, stored_plans
):
    layout_df = jobs.packed_sequences(spark, corpus.folder)
    chunks, expected = layout_df.collect(), []
    for doc_id, text in corpus.rows(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        doc_chunks = (
            (start, token_ids[start : start + 4096])
            for start in range(0, len(token_ids), 4096)
        )
        expected += [
            (doc_id, start, len(chunk_tokens), zlib.crc32(chunk_tokens), len(token_ids))
            for start, chunk_tokens in doc_chunks
        ]
    assert sorted(chunk[:5] for chunk in chunks) == expected
    assert count_sequences(chunks, 4096) <= math.ceil(
        1.015 * sum(chunk.length for chunk in chunks) / 4096
    )
    assert_distributed([*stored_plans, get_formatted_plan(layout_df)])


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [*EDGE_CASE_ROWS, *enumerate(make_edge_case_texts(2000), 100)]
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(make_documents(spark, rows)),
        tokenizer,
        end_id=2,
        capacity=100,
    )
    packed_df = packing.pack_chunks(chunks_df, capacity=100, classes=32)
    chunks = packed_df.collect()
    assembled_rows = packing.assemble_sequences(
        packed_df, pad_id=60_000, capacity=100
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assembled_rows
    }
    assert count_sequences(chunks, 100) == len(sequences) and {
        len(token_ids) for token_ids in sequences.values()
    } == {100}
    assert all(
        set(sequences[row.sequence_id][sum(row.lengths) :]) <= {60_000}
        for row in assembled_rows
    )

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, start, *token_ids[start : start + 100])
            for start in range(0, len(token_ids), 100)
        )
    actual = (
        (
            chunk.doc_id,
            chunk.start,
            *sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length],
        )
        for chunk in chunks
    )
    assert Counter(actual) == expected


def test_layout_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, 0, 7 if n % 3 else rng.randint(1, 64)) for n in range(3000)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, start long, length long")
    assert_results_equal(
        packing.pack_chunks(chunks_df, 64),
        packing.pack_chunks(chunks_df.repartition(5), 64),
    )
    assert_columns_preserved(
        packing.pack_chunks(with_conflicting_columns(chunks_df), 64),
        "sequence_id",
        "offset",
    )
    with pytest.raises(ValueError, match="no length from 1 to 32"):
        packing.pack_chunks(chunks_df, 32)


def test_handles_empty_input(spark):
    assert jobs.sequence_layout(make_documents(spark, [])).collect() == []
