"""Tests that near-duplicate detection finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from cohortlens.llm import jobs, minhash, near_duplicates, tiles
from cohortlens.llm.components import connected_components
from cohortlens.llm.minhash import SimilarityConfig
from cohortlens.llm.near_duplicates import (
    MAX_BUCKET_SIZE,
    drop_near_duplicates,
    find_near_duplicates,
)
from cohortlens.operators import skew
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, assert_results_equal
from tests.support.plans import assert_distributed, get_formatted_plan


def reference_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "block_members, crowd_members, broadcast_rows",
    [
        (512, MAX_BUCKET_SIZE, skew.BROADCAST_ROWS),
        (16, MAX_BUCKET_SIZE, -1),
        (512, 3, skew.BROADCAST_ROWS),
    ],
    ids=["plain", "small_blocks", "small_crowds"],
)
def test_matches_all_pairs_comparison_on_cluster_and_chain(
    spark, monkeypatch, block_members, crowd_members, broadcast_rows
):
    """Most of the cluster is close to the similarity threshold, and the two ends of the edit chain share no shingles."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    texts = [
        apply_random_edits(make_random_text(1, 150), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    texts += [
        f"{make_random_text(2, 60)} {make_random_text(100 + n, rng.randint(3, 40))}"
        for n in range(60)
    ] + [make_random_text(3, 100)]
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    shingle_sets = [set(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    assert 20 < len(set(roots.values())) < 150
    assert_rows_equal(
        find_near_duplicates(
            make_documents(spark, enumerate(texts)),
            SimilarityConfig(),
            block_members,
            crowd_members,
        ),
        [(n, len(shingle_sets[n]), roots[n], n == roots[n]) for n in range(len(texts))],
    )


def test_threshold_is_inclusive_and_tokenization_matches_definition(spark):
    words = make_random_text(4, 22).split()
    other_words = make_random_text(5, 23).split()
    texts = [
        words,
        words[:19],
        other_words,
        other_words[:19],
        ["É\tb"],
        ["É", "", "B"],
        ["é b"],
        ["b É"],
        ["É\xa0b"],
    ]
    result_df = find_near_duplicates(
        make_documents(spark, enumerate(map(" ".join, texts))),
        SimilarityConfig(3, 0.85),
    )
    expected = [
        (20, 0),
        (17, 0),
        (21, 2),
        (17, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 7),
        (1, 8),
    ]
    assert [row[1:3] for row in sorted(result_df.collect())] == expected


def test_lsh_keys_collide_for_every_pair_within_hamming_radius(spark):
    """The worst case has two mismatches in every chunk but one. With one more, both the LSH index and the matcher miss the pair."""
    num_chunks = SimilarityConfig().chunks
    rng = np.random.default_rng(0)
    shifts = minhash.SYMBOL_BITS * np.arange(minhash.CHUNK_SYMBOLS)
    signatures = [rng.integers(0, 1 << 60, num_chunks)]
    for single_mismatch_chunk in [*range(num_chunks), None]:
        mismatch_shifts = (
            rng.choice(
                shifts, 1 if chunk == single_mismatch_chunk else 2, replace=False
            )
            for chunk in range(num_chunks)
        )
        signatures.append(
            signatures[0]
            ^ [
                (rng.integers(1, 4096, len(chunk_shifts)) << chunk_shifts).sum()
                for chunk_shifts in mismatch_shifts
            ]
        )
    signatures_df = spark.createDataFrame(
        enumerate(np.array(signatures).tolist()), "node long, signature array<long>"
    )
    keys_df = minhash.build_lsh_keys(signatures_df)
    candidates_df = (
        keys_df.join(keys_df.filter("node = 0").select("key"), "key")
        .select("node")
        .distinct()
    )
    assert sorted(row.node for row in candidates_df.collect()) == list(
        range(num_chunks + 1)
    )
    matcher = minhash.match_signatures(
        np.concatenate(signatures), num_chunks * np.arange(len(signatures) + 1)
    )
    assert matcher(0, 1).tolist() == [True] * num_chunks + [False]


def test_large_bucket_is_linked_to_pivot_using_only_bounded_blocks(spark):
    def make_pivot_only_matcher(values, offsets):
        assert len(values) < 100 and values[0] == 0
        return lambda member, start: np.full(len(values) - start, values[member] == 0)

    members_df = spark.range(5000).selectExpr(
        "1L AS group", "id AS node", "-id AS centrality", "array(id) AS payload"
    )
    edges_df = tiles.link_matching_members(
        members_df, make_pivot_only_matcher, block_members=50
    )
    assert_rows_equal(edges_df, [(node, 0) for node in range(1, 5000)])


def test_bucket_split_separates_dissimilar_sets_and_keeps_pairs_at_threshold(spark):
    """All sets share a passage. Pairs at exactly 0.8 similarity differ in their rare shingles (0, 1) or have almost none (2, 3)."""
    passage = list(range(12))
    shingle_sets = [
        [*passage, *range(20, 24)],
        [*passage, *range(20, 28)],
        passage,
        [*passage, 30, 31, 32],
    ]
    shingle_sets += [[*passage, *range(100 * n, 100 * n + 4)] for n in range(1, 200)]
    shingle_sets = spark.createDataFrame(
        enumerate(shingle_sets), "node long, payload array<long>"
    )
    split_df = near_duplicates._split_oversized_buckets(
        shingle_sets.selectExpr("node", "-1L AS key"),
        shingle_sets,
        SimilarityConfig(),
        10,
    )
    buckets_df = (
        split_df.groupBy("key")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .filter("size(nodes) > 1")
    )
    assert_rows_equal(buckets_df, [(-1, [2, 3]), (23, [0, 1])])


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (7000, 7000),
        (800, 801),
        (801, 800),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"), links_in_memory=5
    )
    assert_rows_equal(
        components_df,
        sorted((node, root) for node, root in roots.items() if node != root),
    )


def test_job_matches_reference_sql(spark, corpus, stored_plans):
    result_df = jobs.near_duplicate_components(spark, corpus.folder)
    assert_results_equal(result_df, corpus.stated("near_duplicate_components"))
    assert_distributed([*stored_plans, get_formatted_plan(result_df)])


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[9][1]
    duplicate_text = EDGE_CASE_ROWS[3][1]
    rows = [
        *EDGE_CASE_ROWS,
        (9, f"{long_text} and more"),
        (None, duplicate_text),
        (4, "same id, other text"),
        (None, None),
        (1, None),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    result_df = find_near_duplicates(docs_df)
    assert_results_equal(result_df.select("doc_id"), docs_df.select("doc_id"))
    assert_rows_equal(
        result_df.filter("NOT kept"), [(None, 3, 4, False), (9, 39_998, 8, False)]
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert_results_equal(
        deduplicated_df.select("doc_id", "text"),
        make_documents(spark, [*rows[:4], *rows[5:10], *rows[12:]]),
    )
    assert_columns_preserved(deduplicated_df)
    assert find_near_duplicates(docs_df.filter(lit(False))).collect() == []
