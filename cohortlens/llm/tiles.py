"""Connected components within groups under a pairwise match predicate, without materializing the pairs.

Each group is hash-partitioned into blocks of bounded size, with its most central member (the pivot) replicated
to every block. Members that connect to the pivot within their block are resolved, so a cluster of near-duplicates
takes linear time. Only the unresolved members are compared with the other blocks, in tiles of two blocks that
are distributed across tasks. Each tile returns a spanning forest instead of its pairs, and the result is exact.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from cohortlens.llm.batches import flatten
from cohortlens.llm.frames import indices, repartition_by_key
from cohortlens.operators.skew import lookup_join
from cohortlens.sources.storage import checkpoint

MAX_BLOCK_SIZE = 512
# When sizing blocks, this many payload values count as one additional member.
_VALUES_PER_MEMBER = 512

# Takes a tile's flattened payloads and their offsets, and returns a function that tests one member against all members from a start index.
Matcher = Callable[[np.ndarray, np.ndarray], Callable[[int, int], np.ndarray]]


def link_matching_members(
    members_df: DataFrame, matcher: Matcher, block_members: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as the matching pairs within each group.

    ``members_df`` has the numeric columns ``group``, ``node`` and ``centrality`` and a numeric array, ``payload``.
    It is read twice, so it should be materialized. ``centrality`` and ``block_members`` affect only performance.
    """
    large_groups_df = checkpoint(
        _compute_block_counts(members_df, block_members).filter("blocks > 1")
    )
    block_ids_sql = (
        "if(node = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    assigned_df = (
        lookup_join(members_df, large_groups_df, "group", "left")
        .fillna(1, "blocks")
        .selectExpr("*", f"explode({block_ids_sql}) AS block")
    )
    initial_blocks_df = _collect_members(assigned_df, "block").withColumn(
        "roots", indices(size("members"))
    )
    blocks_df = checkpoint(_merge_tile_components(initial_blocks_df, lit(0), matcher))

    multi_block_df = blocks_df.filter("blocks > 1").drop("links")
    unresolved_df = multi_block_df.selectExpr(
        "group", "blocks", "inline(filter(members, (member, at) -> roots[at] != 0))"
    )
    band_counts_df = checkpoint(
        _compute_block_counts(unresolved_df, block_members).selectExpr(
            "group", "blocks AS bands"
        )
    )
    links_df = blocks_df.select("links")
    if not band_counts_df.isEmpty():
        links_df = links_df.union(
            _merge_tile_components(
                _build_tiles(multi_block_df, unresolved_df, band_counts_df),
                col("probes"),
                matcher,
            ).select("links")
        )
    return links_df.select(inline("links"))


def _compute_block_counts(members_df: DataFrame, block_members: int) -> DataFrame:
    """Return the required number of ``blocks`` and the ``pivot`` for each group."""
    weight = F.sum(1 + size("payload") / _VALUES_PER_MEMBER)
    return members_df.groupBy("group").agg(
        least(ceil(weight / block_members), F.count("*")).alias("blocks"),
        F.max(struct("centrality", "node"))["node"].alias("pivot"),
    )


def _collect_members(assigned_df: DataFrame, partition_col: str) -> DataFrame:
    """Collect the ``members`` of each partition of a group into one row, sorted by descending centrality."""
    members = sort_array(
        collect_list(struct("centrality", "node", "payload")), asc=False
    )
    return assigned_df.groupBy("group", "blocks", partition_col).agg(
        members.alias("members")
    )


def _build_tiles(
    multi_block_df: DataFrame, unresolved_df: DataFrame, band_counts_df: DataFrame
) -> DataFrame:
    """Pair each band of a group's unresolved members with each of its blocks. The band forms the first ``probes`` members."""
    join_keys = ["group", "band", "block"]
    bands_df = _collect_members(
        lookup_join(unresolved_df, band_counts_df, "group").selectExpr(
            "*", "pmod(xxhash64(node), bands) AS band"
        ),
        "band",
    )
    probe_side_df = bands_df.selectExpr(
        "group",
        "band",
        "explode(sequence(0, blocks - 1)) AS block",
        "members AS guests",
    )
    block_side_df = lookup_join(multi_block_df, band_counts_df, "group").selectExpr(
        "*", "explode(sequence(0, bands - 1)) AS band"
    )
    return (
        repartition_by_key(probe_side_df, *join_keys)
        .join(repartition_by_key(block_side_df, *join_keys).hint("merge"), join_keys)
        .selectExpr(
            "size(guests) AS probes",
            "concat(guests, members) AS members",
            "concat(sequence(0, size(guests) - 1), transform(roots, root -> size(guests) + root)) AS roots",
        )
    )


def _merge_tile_components(
    tiles_df: DataFrame, probe_count: Column, matcher: Matcher
) -> DataFrame:
    """Merge the matching components of each tile, and add a ``links`` column with one edge per merge.

    For each of a tile's ``members``, ``roots`` holds the index of the first member of its component.
    """

    def merge_tiles(
        payloads: pa.Array, initial_roots: pa.Array, probe_counts: pa.Array
    ) -> pa.Array:
        members, tile_offsets = flatten(payloads)
        values, offsets = flatten(members)
        values = values.to_numpy()
        roots = initial_roots.flatten().to_numpy().copy()
        for start, end, count in zip(
            tile_offsets, tile_offsets[1:], probe_counts.to_pylist()
        ):
            member_offsets = offsets[start : end + 1]
            _union_matches(
                roots[start:end],
                matcher(
                    values[member_offsets[0] : member_offsets[-1]],
                    member_offsets - member_offsets[0],
                ),
                count,
            )
        return pa.ListArray.from_arrays(tile_offsets, roots)

    merged_roots = arrow_udf(merge_tiles, "array<int>").asNondeterministic()(
        "members.payload", "roots", probe_count
    )
    former_roots_sql = "filter(roots, (root, at) -> root = at AND merged[at] != at)"
    links = expr(
        f"transform({former_roots_sql}, at -> struct(members[at].node AS node, members[merged[at]].node AS root))"
    )
    return (
        tiles_df.withColumn("merged", merged_roots)
        .withColumns({"links": links, "roots": col("merged")})
        .drop("merged")
    )


def _union_matches(
    roots: np.ndarray, match_fn: Callable[[int, int], np.ndarray], probe_count: int
) -> None:
    """Update ``roots`` in place, comparing the first ``probe_count`` members with the rest, or all pairs if it is 0."""
    for member in range(probe_count or len(roots) - 1):
        start = probe_count or member + 1
        in_other_component = roots[start:] != roots[member]
        if in_other_component.any() and len(
            matched_roots := roots[start:][in_other_component & match_fn(member, start)]
        ):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[matched_roots] = merge_mask[roots[member]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
