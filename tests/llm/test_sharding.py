"""Tests that sharding minimizes the largest shard size regardless of the initial grid resolution."""

import random
import zlib
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from cohortlens.llm import jobs, sharding
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_results_equal
from tests.support.plans import assert_distributed, get_formatted_plan


def compute_min_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum possible size of the largest shard, using dynamic programming over all split points."""
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(min_capacities[: n + 1], total - prefix_sums[: n + 1]).min()
                for n, total in enumerate(prefix_sums)
            ]
        )
    return min_capacities[-1]


def group_by_shard(rows) -> dict[int, list]:
    """Group rows by shard, asserting that the slots in each shard are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(rows_by_shard[row.shard])
        rows_by_shard[row.shard].append(row)
    return rows_by_shard


@pytest.mark.parametrize(
    "grid, hot_share, shards", [(1024, 0, 16), (16, 0, 7), (3, 0.33, 5), (8, 0, 1)]
)
def test_minimizes_largest_shard_size(spark, grid, hot_share, shards):
    rng = random.Random(grid)
    input_rows = [
        (
            n,
            0 if rng.random() < hot_share else rng.randint(1, 700),
            int(rng.paretovariate(1.5) * 10),
        )
        for n in range(1000)
    ]
    input_df = spark.createDataFrame(input_rows, "doc_id long, family long, bytes long")
    assigned_df = sharding.assign_shards(
        input_df, shards, col("bytes"), col("family"), grid
    )
    rows = assigned_df.orderBy(xxhash64("family")).collect()
    groups = [list(group) for _, group in groupby(rows, lambda row: row.family)]
    assert all(len({row.shard for row in group}) == 1 for group in groups)
    assert [shard for shard, _ in groupby(row.shard for row in rows)] == list(
        range(shards)
    )
    max_shard_size = max(
        sum(row.bytes for row in shard) for shard in group_by_shard(rows).values()
    )
    assert max_shard_size == compute_min_capacity(
        [sum(row.bytes for row in group) for group in groups], shards
    )


def test_job_balances_shards_and_colocates_duplicates(spark, corpus, stored_plans):
    result_df = jobs.balanced_shards(spark, corpus.folder)
    texts = {
        doc_id: text.encode()
        for doc_id, text in corpus.rows("SELECT doc_id, text FROM documents")
    }
    rows = result_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = [
        sum(row["size"] for row in shard) for shard in group_by_shard(rows).values()
    ]
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.05 * np.mean(shard_sizes)
    assert_distributed([*stored_plans, get_formatted_plan(result_df)])


def test_handles_edge_case_rows(spark, tmp_path):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    assigned_df = sharding.assign_shards(docs_df)
    rows_by_shard = group_by_shard(assigned_df.collect())
    assert (
        sorted(rows_by_shard) == list(range(8))
        and sorted(map(len, rows_by_shard.values())) == [1] * 6 + [2] * 2
    )
    written_df = sharding.write_shards(
        sharding.assign_shards(docs_df.repartition(3)), f"{tmp_path}/shards"
    )
    assert_results_equal(written_df.select(assigned_df.columns), assigned_df)
    assert_columns_preserved(
        sharding.assign_shards(with_conflicting_columns(docs_df)), "shard", "slot"
    )
    assert sharding.assign_shards(make_documents(spark, [])).collect() == []
