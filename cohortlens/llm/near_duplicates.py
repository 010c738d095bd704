"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are collapsed into a single node.
2. The index finds all signature pairs within the Hamming radius. Their connected components are candidate groups.
3. Only members of a candidate group are re-read, and edges are verified against their full shingle sets.

Both comparisons run in ``tiles``, which returns spanning forests instead of all pairs and splits large groups.
Boilerplate shared by many documents skews the index towards a few oversized buckets. Those buckets are first
split by their members' rarest shingles, which separates unrelated documents without losing any matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    first,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from cohortlens.llm.components import connected_components
from cohortlens.llm.frames import nest_columns, repartition_by_key, unnest_columns
from cohortlens.llm.minhash import SimilarityConfig, build_lsh_keys, match_signatures
from cohortlens.llm.tiles import MAX_BLOCK_SIZE, link_matching_members
from cohortlens.operators.skew import lookup_join
from cohortlens.sources.storage import checkpoint

# Above roughly this size, comparing a member with the rest of its bucket costs more than counting its shingles.
MAX_BUCKET_SIZE = 16_384

_SAME_ROW_CONDITION = "doc_id <=> wanted_id"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_block_size: int = MAX_BLOCK_SIZE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates, and rows with
    that id are kept. Null texts and texts without words match nothing. Duplicate rows get the same result;
    rows with the same id but different texts are separate documents. Null ids sort last, so ``component_id``
    is null only if the component has no other id. Other columns are ignored.
    ``max_block_size`` and ``max_bucket_size`` affect performance only.
    """
    component_id_expr = "if(keeper IS NULL, doc_id, keeper.doc_id)"
    return _assign_representatives(
        docs, similarity, max_block_size, max_bucket_size
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_id_expr} AS component_id",
        f"doc_id <=> {component_id_expr} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_block_size: int = MAX_BLOCK_SIZE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Deduplicate to one row per component, keeping a row with the smallest ``doc_id`` and all of its columns.

    This also applies to exact duplicate rows and null ids. Rows without words belong to no component and are all kept.
    """
    duplicate_keys = checkpoint(
        _assign_representatives(docs, similarity, max_block_size, max_bucket_size)
        .filter("keeper IS NOT NULL")
        .selectExpr(
            "row_key",
            "doc_id AS wanted_id",
            "row_key = keeper.row_key AND doc_id <=> keeper.doc_id AS keeps",
        )
        .groupBy("row_key", "wanted_id", "keeps")
        .count()
        .filter("count > 1 OR NOT keeps")
    )
    rows = nest_columns(docs, doc_id=col("doc_id"), row_key=_row_key())
    unique_rows = lookup_join(
        rows, duplicate_keys, "row_key", "left_anti", _SAME_ROW_CONDITION
    )
    representative_copies = lookup_join(
        rows,
        duplicate_keys.filter("keeps"),
        "row_key",
        "left_semi",
        _SAME_ROW_CONDITION,
    )
    return unnest_columns(
        unique_rows.unionByName(
            representative_copies.dropDuplicates(["row_key", "doc_id"])
        )
    )


def _assign_representatives(
    docs: DataFrame,
    similarity: SimilarityConfig,
    max_block_size: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return each row's sketch and its component's representative, ``keeper``, which is null if it has no duplicates."""
    docs = docs.select("doc_id", "text", _row_key().alias("row_key"))
    sketches = checkpoint(
        docs.withColumn("sketch", similarity.sketch("text")).select(
            "doc_id", "row_key", "sketch.*"
        )
    )
    nodes = checkpoint(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "digest_rest")
        .agg(
            F.min(
                struct(isnull("doc_id").alias("nameless"), "doc_id", "row_key")
            ).alias("first"),
            first("signature").alias("signature"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    bucket_members = checkpoint(
        _get_bucket_members(docs, nodes, similarity, max_bucket_size)
    )
    candidate_groups = connected_components(
        link_matching_members(bucket_members, match_signatures, max_block_size)
    )
    candidates = checkpoint(
        _get_candidate_group_members(
            docs, nodes, bucket_members, candidate_groups, similarity
        )
    )
    components = connected_components(
        link_matching_members(candidates, similarity.match_sets, max_block_size)
    )

    duplicate_nodes = checkpoint(
        nodes.join(_with_root_rows(components), "node", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr(
            "digest", "digest_rest AS rest", "first", "coalesce(root, node) AS root"
        )
    )
    representatives = checkpoint(
        duplicate_nodes.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    representatives_by_digest = lookup_join(
        duplicate_nodes, representatives, "root"
    ).select("digest", "rest", "keeper")
    return lookup_join(
        sketches, representatives_by_digest, "digest", "left", "digest_rest = rest"
    )


def _get_bucket_members(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    max_bucket_size: int,
) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, along with their signatures."""
    postings = build_lsh_keys(
        repartition_by_key(nodes.select("node", "signature"), "node")
    )
    buckets = _find_candidate_buckets(postings)
    members = lookup_join(postings, buckets, "key")
    is_oversized = col("size") > max_bucket_size
    if not buckets.filter(is_oversized).isEmpty():
        members = checkpoint(members)
        oversized_postings = members.filter(is_oversized).select("node", "key")
        shingle_sets = checkpoint(
            _with_shingle_sets(
                oversized_postings.select("node").distinct(), docs, nodes, similarity
            )
        )
        split_postings = checkpoint(
            _split_oversized_buckets(
                oversized_postings, shingle_sets, similarity, max_bucket_size
            )
        )
        members = members.filter(~is_oversized).unionByName(
            lookup_join(split_postings, _find_candidate_buckets(split_postings), "key")
        )
    return (
        members.join(nodes.select("node", "signature"), "node")
        .withColumn("centrality", F.sum("size").over(Window.partitionBy("node")))
        .selectExpr("key AS group", "node", "centrality", "signature AS payload")
    )


def _find_candidate_buckets(postings: DataFrame) -> DataFrame:
    """Return the ``key`` and ``size`` of each multi-node bucket, deduplicating buckets with identical members."""
    return checkpoint(
        postings.groupBy("key")
        .agg(
            count("*").alias("size"),
            F.min("node").alias("least"),
            bit_xor(xxhash64("node")).alias("roster"),
        )
        .filter("size > 1")
        .groupBy("size", "least", "roster")
        .agg(F.min("key").alias("key"))
        .select("key", "size")
    )


def _split_oversized_buckets(
    postings: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    max_bucket_size: int,
) -> DataFrame:
    """Re-key the postings of oversized buckets by prefix filtering, so that near-duplicates still share a key.

    With shingles ranked by descending frequency, the last shingle two near-duplicates share has a rank of at
    least ``threshold * n_shingles`` in both sets (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each node is therefore
    indexed under the rare shingles in that tail, and stays in its original buckets only if the tail contains
    a frequent shingle.
    """
    numerator, denominator = similarity.fraction
    node_shingles = shingle_sets.selectExpr(
        "node", "bigint(size(payload)) AS n_shingles", "explode(payload) AS key"
    )
    shared_shingles = checkpoint(
        node_shingles.groupBy("key")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    rank = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "key"))
        .cast("long")
    )
    ranked = lookup_join(node_shingles, shared_shingles, "key").withColumn("rank", rank)
    tail_shingles = checkpoint(
        ranked.filter(denominator * col("rank") >= numerator * col("n_shingles"))
    )
    is_frequent = col("holders") > max_bucket_size
    retained_postings = postings.join(
        tail_shingles.filter(is_frequent).select("node").distinct(), "node", "left_semi"
    )
    return retained_postings.unionByName(
        tail_shingles.filter(~is_frequent).select("node", "key")
    )


def _get_candidate_group_members(
    docs: DataFrame,
    nodes: DataFrame,
    bucket_members: DataFrame,
    candidate_groups: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the nodes in each candidate group, along with their full shingle sets."""
    centrality = bucket_members.groupBy("node").agg(
        F.max("centrality").alias("centrality")
    )
    members = (
        _with_root_rows(candidate_groups)
        .withColumnRenamed("root", "group")
        .join(centrality, "node")
    )
    return _with_shingle_sets(members, docs, nodes, similarity)


def _with_shingle_sets(
    members: DataFrame, docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each node's shingle set as ``payload``, computed from one of its documents. Nodes must be distinct."""
    lookup_keys = checkpoint(
        members.join(
            nodes.selectExpr("node", "first.row_key", "first.doc_id AS wanted_id"),
            "node",
        )
    )
    return (
        lookup_join(docs, lookup_keys, "row_key", "inner", _SAME_ROW_CONDITION)
        .dropDuplicates(["node"])
        .select(*members.columns, similarity.shingles("text").alias("payload"))
    )


def _with_root_rows(components: DataFrame) -> DataFrame:
    """Add a row mapping each component's root to itself."""
    return components.unionByName(
        components.select("root").distinct().selectExpr("root AS node", "root")
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text")
