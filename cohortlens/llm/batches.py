"""Helpers for processing Arrow batches of text on executors, in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cohortlens.llm.frames import text_or_empty

SLICE_BYTES = 1 << 20
# Fixed overhead added to each row's size, which also caps the row count of a slice of short texts.
_ROW_OVERHEAD_BYTES = 1 << 10

Kernel = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def apply_text_kernel(
    kernel: Kernel, result_type: str, text: Column | str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``kernel`` to slices of a text column as an Arrow UDF.

    The kernel receives nulls as empty strings and invalid UTF-8 bytes as U+FFFD.
    The UDF is marked nondeterministic only to stop the optimizer from re-evaluating it for each reference.
    """

    def iter_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            yield from slice_texts(batch, slice_bytes)
            release_memory()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from kernel(iter_slices(batches))
        release_memory()

    return arrow_udf(process_batches, result_type).asNondeterministic()(
        make_valid_utf8(text_or_empty(text))
    )


def release_memory() -> None:
    """Release unused memory to the OS.

    Arrow and NumPy each retain freed memory, so a long-lived process would otherwise hold both peak allocations.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_row_ranges(
    sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Split rows into contiguous ranges of at most ``slice_bytes`` each, not counting a range's last row."""
    weights = sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES
    slice_ids = (np.cumsum(weights) - weights) // slice_bytes
    return list(
        pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """Slice an array of non-null texts using :func:`split_row_ranges`."""
    return [
        texts[start:end]
        for start, end in split_row_ranges(
            pc.binary_length(texts).to_numpy(), slice_bytes
        )
    ]


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data`` and ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace. Return each word's row index, its dictionary index, and the word dictionary."""
    words, offsets = flatten(pc.ascii_split_whitespace(texts))
    encoded = words.dictionary_encode()
    non_empty = pc.binary_length(words).to_numpy() > 0
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return (
        row_indices[non_empty],
        encoded.indices.to_numpy()[non_empty],
        encoded.dictionary,
    )
