"""Byte-level BPE encoding (with offsets) and decoding over Arrow batches, using the ``tokenizers`` library.

The library operates on strings, so each byte is mapped to one printable character. Decoding inverts that
mapping and concatenates the bytes before decoding UTF-8, because a token may end in the middle of a character.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from cohortlens.llm.batches import (
    flatten,
    array_from_buffers,
    apply_text_kernel,
    split_row_ranges,
    to_bytes,
)
from cohortlens.llm.frames import nest_columns, unnest_columns
from cohortlens.llm.tokenizing import DICTIONARY_BYTES, BatchEncoder

# Pre-tokenizes into contractions, words, numbers, other symbols and whitespace. Merges never cross these boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def build_byte_to_unicode_table() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused one from U+0100."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def tokenizer_from_ranks(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a BPE tokenizer that repeatedly merges the lowest-ranked adjacent pair within each ``pattern`` match.

    Ranks do not record which pair produced a token, so every split into two valid tokens becomes a merge rule.
    """
    byte_to_unicode = build_byte_to_unicode_table()
    vocabulary = {
        "".join(byte_to_unicode[byte] for byte in token): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_at in range(1, len(token))
        if token[:split_at] in vocabulary and token[split_at:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    offsets: bool = True,
    round_trip: bool = False,
    by_word: bool = True,
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding token ``ids`` and, with ``offsets``, ``starts`` and ``ends``.

    Offsets are in code points and end-exclusive. Tokens that share a character each span the whole character.
    ``round_trip`` also adds ``decoded_bytes`` as in :func:`decode`, without a second Python worker per task.
    Disable ``by_word`` if the pattern's matches can span words (see ``tokenizing.BatchEncoder``).
    Null or empty text yields no tokens. All rows are preserved, and existing output columns are overwritten.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer.to_str(), _build_token_bytes_table(tokenizer))
    )
    fields = dict.fromkeys(
        ["ids", "starts", "ends"] if offsets else ["ids"], "array<int>"
    )
    fields |= {"decoded_bytes": "binary"} if round_trip else {}

    def encode_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer_json, tokens = broadcast.value
        encoder = BatchEncoder(tokenizer_json, by_word)
        locator = _TokenOffsetLocator(tokens) if offsets else None
        for texts in slices:
            for ids, row_offsets in encoder.encode(texts):
                flat_arrays = [ids, *(locator(ids, row_offsets) if offsets else ())]
                columns = [
                    pa.ListArray.from_arrays(row_offsets, values.astype(np.int32))
                    for values in flat_arrays
                ]
                columns += [_decode_to_bytes(tokens, columns[0])] if round_trip else []
                yield pa.StructArray.from_arrays(columns, list(fields))

    result_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"
    encoded_df = nest_columns(
        docs,
        tokens=apply_text_kernel(encode_slices, result_type, "text", DICTIONARY_BYTES),
    )
    return unnest_columns(encoded_df.select("row", "tokens.*"), *fields)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, adding the exact bytes as ``decoded_bytes`` and the text as ``decoded``.

    If the ids start or end in the middle of a character, the text contains U+FFFD there. A null array is
    treated as empty, while an array containing an unknown or null id decodes to null. All rows are
    preserved, and existing output columns are overwritten.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        _build_token_bytes_table(tokenizer)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in split_row_ranges(4 * np.diff(flatten(batch)[1])):
                yield _decode_to_bytes(broadcast.value, batch[start:end])

    bytes_df = nest_columns(
        df,
        decoded_bytes=arrow_udf(decode_batches, "binary").asNondeterministic()("ids"),
    )
    decoded_df = bytes_df.withColumn(
        "decoded", make_valid_utf8(col("decoded_bytes").cast("string"))
    )
    return unnest_columns(decoded_df, "decoded_bytes", "decoded")


def _build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build an id-to-bytes lookup by inverting the byte mapping. The last entry is a null sentinel for unknown ids."""
    to_latin1 = str.maketrans(
        {
            character: byte
            for byte, character in enumerate(build_byte_to_unicode_table())
        }
    )
    bytes_by_id = {
        i: token.translate(to_latin1).encode("latin-1")
        for token, i in tokenizer.get_vocab(False).items()
    }
    bytes_by_id |= {
        i: token.content.encode()
        for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        [bytes_by_id.get(i) for i in range(max(bytes_by_id) + 2)], pa.binary()
    )


def _decode_to_bytes(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids, row_offsets = flatten(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    token_bytes = tokens.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    data, offsets = to_bytes(token_bytes)
    invalid_positions = np.flatnonzero(
        token_bytes.is_null().to_numpy(zero_copy_only=False)
    )
    is_valid_row = np.diff(np.searchsorted(invalid_positions, row_offsets)) == 0
    return pc.if_else(
        is_valid_row, array_from_buffers(data, offsets[row_offsets], pa.binary()), None
    )


class _TokenOffsetLocator:
    """Computes each token's character offsets by counting the UTF-8 lead bytes in each token."""

    def __init__(self, tokens: pa.Array):
        lead_byte_flags = [
            [byte & 0xC0 != 0x80 for byte in token or b""]
            for token in tokens.to_pylist()
        ]
        self.begun = np.array([sum(flags) for flags in lead_byte_flags])
        self.continued = np.array([flags[:1] == [False] for flags in lead_byte_flags])

    def __call__(
        self, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        char_offsets = np.concatenate([[0], np.cumsum(self.begun[ids])])
        text_starts = np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
        return (
            char_offsets[:-1] - text_starts - self.continued[ids],
            char_offsets[1:] - text_starts,
        )
