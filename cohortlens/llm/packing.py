"""Pack tokenized documents into training sequences, minimizing padding and document splits.

Spark builds a histogram of chunk lengths, ``cutting_stock`` turns it into packing patterns, and each chunk is
assigned to a sequence by its rank among chunks of the same length. No task has to bin-pack a list of documents.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from cohortlens.llm.batches import array_from_buffers, apply_text_kernel
from cohortlens.llm.cutting_stock import Pattern, plan_patterns
from cohortlens.llm.frames import nest_columns, bind_once, rank_by_hash, unnest_columns
from cohortlens.llm.tokenizing import DICTIONARY_BYTES, BatchEncoder
from cohortlens.sources.storage import checkpoint

_ID_BYTES = 4
_ALLOCATION_COLUMNS = (
    "units",
    "first_position",
    "end_position",
    "first_sequence",
    "per_sequence",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 4096,
    by_word: bool = True,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into chunks every ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (encoded as little-endian uint32).
    A null or empty text yields only the end token. Duplicate rows and null ids are treated as ordinary
    documents, and other columns are ignored. See ``tokenizing.BatchEncoder`` for ``by_word``.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(broadcast_tokenizer.value, by_word)
        for texts in batches:
            for ids, offsets in encoder.encode(texts):
                ids_with_eos = np.insert(ids.astype("<u4"), offsets[1:], end_id)
                yield array_from_buffers(
                    ids_with_eos,
                    _ID_BYTES * (offsets + np.arange(len(offsets))),
                    pa.binary(),
                )

    def split_into_chunks(ids: Column) -> Column:
        num_tokens = (octet_length(ids) / _ID_BYTES).cast("long")
        return transform(
            sequence(lit(0), num_tokens - 1, lit(capacity)),
            lambda start: struct(
                start.alias("start"),
                least(num_tokens - start, lit(capacity)).alias("length"),
                num_tokens.alias("doc_tokens"),
                substring(
                    ids, (_ID_BYTES * start + 1).cast("int"), _ID_BYTES * capacity
                ).alias("ids"),
            ),
        )

    tokenized = docs.select(
        "doc_id",
        apply_text_kernel(kernel, "binary", "text", DICTIONARY_BYTES).alias("all_ids"),
    )
    return tokenized.select(
        "doc_id", inline(bind_once(col("all_ids"), split_into_chunks))
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 4096, classes: int = 256
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Chunks must have a ``length`` from 1 to ``capacity``. Other columns pass through, and existing ``sequence_id``
    and ``offset`` columns are overwritten. For planning, lengths are rounded up into at most ``classes`` size
    classes, which bounds the linear program at an average cost of half a class width of padding per chunk.
    Chunks within a class are ranked by content hash, so the result does not depend on row order or
    partitioning. Empty input returns no rows.
    """
    num_classes = min(classes, capacity)
    length = col("length").cast("long")
    units = when(length.between(1, capacity), ceil(length * num_classes / capacity))
    rows = checkpoint(
        nest_columns(
            chunks,
            content=xxhash64(struct("*").cast("string")),
            length=length,
            units=units,
        )
    )
    histogram = dict(rows.groupBy("units").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Small enough to broadcast: at most a few rows per pair of size classes, regardless of the number of chunks.
    allocations = chunks.sparkSession.createDataFrame(
        _build_allocation_table(plan_patterns(histogram, num_classes))
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("units"), "position"
    )
    packed = (
        rank_by_hash(rows, "units", ["content"], sum(histogram.values()))
        .join(broadcast(allocations), "units")
        .filter("position >= first_position AND position < end_position")
        .withColumn(
            "sequence_id",
            expr("first_sequence + (position - first_position) div per_sequence"),
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
    )
    return unnest_columns(packed, "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``capacity``, plus its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        _ID_BYTES * capacity,
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    sequences = (
        packed.groupBy("sequence_id").agg(sorted_chunks).withColumn("ids", padded_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


def _build_allocation_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table mapping rank ranges within each size class to ranges of sequence ids."""
    allocations = []
    next_rank = Counter()
    next_sequence_id = 0
    for items, bins in patterns:
        for units, count in items.items():
            allocations.append(
                dict(
                    zip(
                        _ALLOCATION_COLUMNS,
                        (
                            units,
                            next_rank[units],
                            next_rank[units] + bins * count,
                            next_sequence_id,
                            count,
                        ),
                    )
                )
            )
            next_rank[units] += bins * count
        next_sequence_id += bins
    return pa.Table.from_pylist(
        allocations, pa.schema([(name, pa.int64()) for name in _ALLOCATION_COLUMNS])
    )
