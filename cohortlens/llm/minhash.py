"""Shingle sets, b-bit MinHash signatures (Li and König, 2010) and multi-index hash keys (Norouzi et al., 2012).

A signature is a sequence of 12-bit symbols, packed into chunks of five. By the pigeonhole principle, two
signatures that differ in fewer than two symbols per chunk on average have a chunk that differs in at most one.
Each chunk is indexed five times, masking a different symbol each time, so every such pair shares a key.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, posexplode

from cohortlens.llm.batches import apply_text_kernel, split_words

SYMBOL_BITS = 12
CHUNK_SYMBOLS = 5

_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_SYMBOL_HIGH_BITS_MASK = sum(
    1 << (SYMBOL_BITS * (n + 1) - 1) for n in range(CHUNK_SYMBOLS)
)
_SYMBOL_LOW_BITS_MASK = (1 << SYMBOL_BITS * CHUNK_SYMBOLS) - 1 - _SYMBOL_HIGH_BITS_MASK
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: bigint, digest_rest: bigint, signature: array<bigint>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Defines near-duplicates: texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``words`` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter text
    yields one shingle, and a text without words yields none. Shingles are compared by their 64-bit hashes.
    Signatures are sized so that a pair exactly at the threshold falls outside the Hamming radius with
    probability at most ``miss_rate``.
    """

    words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.words < 1
            or not 0.7 <= self.threshold <= 1
            or not 1e-9 <= self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word, a threshold from 0.7 to 1 and a miss rate from 1e-9 to below 1"
            )

    @property
    def chunks(self) -> int:
        """The number of chunks in a signature."""

        def prob_within_radius(chunks: int) -> float:
            num_symbols = CHUNK_SYMBOLS * chunks
            p_match = self.threshold
            return sum(
                math.comb(num_symbols, n)
                * (1 - p_match) ** n
                * p_match ** (num_symbols - n)
                for n in range(2 * chunks)
            )

        return next(
            chunks
            for chunks in count(1)
            if 1 - prob_within_radius(chunks) <= self.miss_rate
        )

    @property
    def fraction(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, the shingle set's hash and the chunked MinHash ``signature``.

        The 128-bit hash is split across ``digest`` and ``digest_rest``.
        """
        chunks = self.chunks

        def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                shingle_sets = _compute_shingle_sets(texts, self.words)
                digests = np.frombuffer(
                    b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
                )
                signatures = pa.ListArray.from_arrays(
                    chunks * np.arange(len(shingle_sets) + 1),
                    _compute_signatures(shingle_sets, chunks).ravel(),
                )
                yield pa.StructArray.from_arrays(
                    [
                        pa.array(map(len, shingle_sets), pa.int64()),
                        digests[::2].copy(),
                        digests[1::2].copy(),
                        signatures,
                    ],
                    ["n_shingles", "digest", "digest_rest", "signature"],
                )

        return apply_text_kernel(kernel, _SKETCH_SCHEMA, text)

    def shingles(self, text: Column | str) -> Column:
        """Return the full set of shingle hashes for each text."""

        def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                shingle_sets = _compute_shingle_sets(texts, self.words)
                yield pa.array(
                    [hashes.view(np.int64) for hashes in shingle_sets],
                    pa.list_(pa.int64()),
                )

        return apply_text_kernel(kernel, "array<bigint>", text)

    def match_sets(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Callable[[int, int], np.ndarray]:
        """Build an exact Jaccard matcher, using integer arithmetic, for a tile of non-empty shingle sets."""
        numerator, denominator = self.fraction
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        sizes = np.diff(offsets)

        def matches(query_idx: int, start_idx: int) -> np.ndarray:
            in_query = np.zeros(len(unique_hashes), np.int32)
            in_query[codes[offsets[query_idx] : offsets[query_idx + 1]]] = 1
            overlap = np.add.reduceat(
                in_query[codes[offsets[start_idx] :]],
                offsets[start_idx:-1] - offsets[start_idx],
                dtype=np.int32,
            )
            return denominator * overlap.astype(np.int64) >= numerator * (
                sizes[query_idx] + sizes[start_idx:] - overlap
            )

        return matches


def match_signatures(
    chunks: np.ndarray, offsets: np.ndarray
) -> Callable[[int, int], np.ndarray]:
    """Build a matcher for a tile of signatures that accepts Hamming distances below twice the number of chunks."""
    signatures = chunks.reshape(len(offsets) - 1, -1)

    def matches(query_idx: int, start_idx: int) -> np.ndarray:
        diff_bits = signatures[start_idx:] ^ signatures[query_idx]
        # The carry sets the high bit of every symbol in which any bit differs.
        mismatch_flags = (
            (diff_bits & _SYMBOL_LOW_BITS_MASK) + _SYMBOL_LOW_BITS_MASK | diff_bits
        ) & _SYMBOL_HIGH_BITS_MASK
        return np.bitwise_count(mismatch_flags).sum(axis=1) < 2 * signatures.shape[1]

    return matches


def build_lsh_keys(signatures: DataFrame) -> DataFrame:
    """Return one LSH ``key`` per ``node``, ``signature`` chunk and masked symbol position."""
    symbol_masks = lit(
        [_SYMBOL_MASK << SYMBOL_BITS * position for position in range(CHUNK_SYMBOLS)]
    )
    return (
        signatures.select("node", posexplode("signature").alias("chunk", "symbols"))
        .withColumn("blank", explode(symbol_masks))
        .selectExpr("node", "xxhash64(chunk, blank, symbols | blank) AS key")
    )


def _compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    rows, codes, words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()), np.uint64
    )
    # Zero-pad each text so that shingles never span two texts and a short text still yields one shingle.
    padded = np.zeros(len(codes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(codes)) + shingle_size * rows] = word_hashes[codes]
    shingles = np.zeros(len(padded) - shingle_size, np.uint64)
    for position in range(shingle_size):
        shingles = (
            shingles * np.uint64(_GOLDEN) + padded[position : position + len(shingles)]
        )
    shingles = _mix_hash(shingles)
    lengths = np.bincount(rows, minlength=len(texts))
    starts = np.cumsum(lengths + shingle_size) - (lengths + shingle_size)
    sizes = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    return [
        _distinct(shingles[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _compute_signatures(shingle_sets: list[np.ndarray], chunks: int) -> np.ndarray:
    """Return one row of chunks per shingle set. Each symbol is a b-bit hash of the minimum under one permutation."""
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    multipliers = _mix_hash(
        np.arange(1, chunks * CHUNK_SYMBOLS + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    min_hashes = np.zeros((len(shingle_sets), len(multipliers)), np.uint64)
    min_hashes[sizes > 0] = np.stack(
        [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers],
        axis=1,
    )
    symbols = (
        (_mix_hash(min_hashes) & np.uint64(_SYMBOL_MASK))
        .astype(np.int64)
        .reshape(len(shingle_sets), chunks, CHUNK_SYMBOLS)
    )
    return (symbols << SYMBOL_BITS * np.arange(CHUNK_SYMBOLS)).sum(axis=2)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(_FIRST_MIX)
    values = (values ^ values >> np.uint64(27)) * np.uint64(_SECOND_MIX)
    return values ^ values >> np.uint64(31)
