"""Size-balanced sharding by minimax linear partitioning of groups that must not be split.

Groups are ordered by a hash of their key, which also shuffles the corpus. The smallest feasible capacity
is found by binary search with a greedy feasibility check. This needs only the prefix sums near the cuts: the
search starts from a coarse grid of prefix sums and fetches finer grids from Spark until every cut is exact.
"""

import math
from bisect import bisect_left, bisect_right
from heapq import nlargest
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftright,
    xxhash64,
)

from cohortlens.llm.frames import (
    nest_columns,
    count_less_than,
    rank_by_hash,
    text_or_empty,
    unnest_columns,
)
from cohortlens.sources.storage import checkpoint, escape_glob

_RANGE_BITS = 12


class Boundary(NamedTuple):
    """The end of a group: its 1-based ``rank``, the cumulative size up to and including it, and its key."""

    rank: int
    total: int
    key: int | None


def text_size() -> Column:
    """Return the size of ``text`` in UTF-8 bytes (0 for null), plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int = 16,
    size: Column | None = None,
    group: Column | None = None,
    grid_size: int = 1024,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive 0-based ``slot`` within it, minimizing the largest shard's size.

    Rows with the same ``group`` (by default the text, with null treated as empty) share a shard. ``size`` defaults to
    :func:`text_size` and is clamped to at least 1. Among the optimal partitions, one with evenly filled shards is
    chosen; shards are empty only if there are too few groups. Slots are ordered by a hash of ``doc_id``, which
    spreads duplicate texts across their shard. Duplicate rows and null ids get their own slots. Other columns
    pass through, and existing ``shard`` and ``slot`` columns are replaced.

    Each search iteration collects about ``grid_size`` prefix sums per shard, regardless of the table size.
    """
    if num_shards < 1 or grid_size < 2:
        raise ValueError("there must be a shard, and a grid of at least 2")
    keyed_df = nest_columns(
        df,
        doc_id=col("doc_id"),
        key=xxhash64(text_or_empty() if group is None else group),
        size=greatest((text_size() if size is None else size).cast("long"), lit(1)),
    )
    boundaries_df, group_count, row_count = _compute_prefix_sums(keyed_df)
    upper_bound_keys = [
        cut.key
        for cut in _find_optimal_cuts(boundaries_df, group_count, num_shards, grid_size)
    ]
    sharded_df = keyed_df.withColumn(
        "shard", count_less_than(upper_bound_keys, col("key"))
    )
    ranked_df = rank_by_hash(
        sharded_df, "shard", ["doc_id", "key"], row_count
    ).withColumnRenamed("position", "slot")
    return unnest_columns(ranked_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table partitioned by shard, with consecutive slots in each file, and read it back."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        escape_glob(path)
    )


def _compute_prefix_sums(keyed_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return every :class:`Boundary`, the group count and the row count. Each key range is summed independently."""
    groups_df = checkpoint(
        keyed_df.groupBy("key")
        .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        .withColumn("key_range", shiftright("key", 64 - _RANGE_BITS))
    )
    aggregations = (
        count("*").alias("groups"),
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
    )
    range_totals = (
        groups_df.groupBy("key_range")
        .agg(*aggregations)
        .toArrow()
        .sort_by("key_range")
        .to_pydict()
    )
    range_offsets = {
        f"{name}_before": [0, *accumulate(range_totals[name])][:-1]
        for name in ("groups", "size")
    }
    offsets_df = _build_integer_lookup(
        groups_df, key_range=range_totals["key_range"], **range_offsets
    )
    range_window = Window.partitionBy("key_range").orderBy("key")
    boundaries_df = groups_df.join(offsets_df, "key_range").select(
        (col("groups_before") + row_number().over(range_window)).alias("rank"),
        (col("size_before") + F.sum("size").over(range_window)).alias("total"),
        "key",
    )
    return (
        checkpoint(boundaries_df),
        sum(range_totals["groups"]),
        sum(range_totals["rows"]),
    )


def _find_optimal_cuts(
    boundaries_df: DataFrame, group_count: int, num_shards: int, grid_size: int
) -> list[Boundary]:
    """Return the end boundary of every shard except the last."""
    if not group_count:
        return []
    known = {Boundary(0, 0, None)}
    ranks_to_fetch = set(range(group_count, 0, -math.ceil(group_count / grid_size)))
    while ranks_to_fetch:
        fetched_df = boundaries_df.join(
            _build_integer_lookup(boundaries_df, rank=sorted(ranks_to_fetch)),
            "rank",
            "left_semi",
        )
        known.update(
            Boundary(*row) for row in zip(*fetched_df.toArrow().to_pydict().values())
        )
        partitioner = _LinearPartitioner(sorted(known))
        cuts = partitioner.cuts(num_shards)
        ranks_to_fetch = {
            rank
            for cut in cuts
            for rank in partitioner.ranks_around(cut, grid_size)
            if 0 < rank <= group_count
        }
    return [partitioner.known[bisect_left(partitioner.totals, cut)] for cut in cuts]


class _LinearPartitioner:
    """Partitions an ordered sequence of groups, given a subset of their boundaries.

    An interval that spans several groups is treated as if it could be cut anywhere. The resulting capacity
    is therefore a lower bound, and it is optimal once all cuts fall on known boundaries.
    """

    def __init__(self, known: list[Boundary]):
        self.known = known
        self.totals = [boundary.total for boundary in known]
        self.end = self.totals[-1]

    def cuts(self, num_shards: int) -> list[int]:
        """Return cuts that split the remaining size as evenly as the smallest feasible capacity allows."""
        capacity = bisect_left(
            range(self.end + 1),
            True,
            key=lambda candidate: self._fits(candidate, num_shards),
        )
        earliest_cuts = [self.end]
        for _ in range(num_shards - 1):
            earliest_cuts.append(self._round_up(earliest_cuts[-1] - capacity))
        groups = (
            (end.total - start.total, start.total)
            for start, end in pairwise(self.known)
            if _are_adjacent(start, end)
        )
        largest_groups, cuts, position = nlargest(num_shards, groups), [], 0
        for remaining in range(num_shards, 1, -1):
            target = position + _compute_fair_share(
                self.end - position,
                remaining,
                [size for size, start in largest_groups if start >= position],
            )
            nearest = min(
                self._round_down(target),
                self._round_up(target),
                key=lambda cut: abs(cut - target),
            )
            position = min(
                max(
                    nearest, earliest_cuts[remaining - 1], self._round_up(position + 1)
                ),
                self._round_down(position + capacity),
            )
            cuts.append(position)
        return cuts

    def ranks_around(self, cut: int, grid_size: int) -> range:
        """Return the ranks of a finer grid around a cut, or an empty range if the cut is on a known boundary."""
        upper_index = bisect_left(self.totals, cut)
        if self.totals[upper_index] == cut:
            return range(0)
        low = self.known[upper_index - 1].rank
        high = self.known[upper_index].rank
        stride = math.ceil((high - low) / grid_size)
        middle = (low + high) // 2
        return range(
            middle - grid_size // 2 * stride,
            middle + grid_size // 2 * stride + 1,
            stride,
        )

    def _fits(self, capacity: int, num_shards: int) -> bool:
        position = 0
        for _ in range(num_shards):
            position = self._round_down(position + capacity)
        return position == self.end

    def _round_down(self, position: int) -> int:
        if position >= self.end:
            return self.end
        upper_index = bisect_right(self.totals, position)
        return (
            self.totals[upper_index - 1]
            if self._is_one_group(upper_index)
            else position
        )

    def _round_up(self, position: int) -> int:
        if position <= 0 or position >= self.end:
            return min(max(position, 0), self.end)
        upper_index = bisect_left(self.totals, position)
        return self.totals[upper_index] if self._is_one_group(upper_index) else position

    def _is_one_group(self, upper_index: int) -> bool:
        return _are_adjacent(self.known[upper_index - 1], self.known[upper_index])


def _are_adjacent(start: Boundary, end: Boundary) -> bool:
    return end.rank == start.rank + 1


def _compute_fair_share(
    total: int, num_shards: int, descending_sizes: list[int]
) -> int:
    """Return the target size per shard after giving every group that exceeds it a dedicated shard."""
    for size in descending_sizes:
        if size * num_shards > total:
            total, num_shards = total - size, num_shards - 1
    return total // num_shards


def _build_integer_lookup(df: DataFrame, **columns: list[int]) -> DataFrame:
    """Build a broadcast lookup table in the session of ``df``. List lengths are bounded by the sharding parameters."""
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return broadcast(df.sparkSession.createDataFrame(table))
