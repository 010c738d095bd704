"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), using only built-in functions.

Every n-gram of ``gram`` tokens is hashed, and the minimum of each ``window`` consecutive hashes is selected.
Two texts that share ``gram + window - 1`` consecutive tokens are guaranteed to share a selected hash, while
overlaps shorter than ``gram`` tokens never produce a match. Each row is processed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from cohortlens.llm.frames import bind_once, sliding_reduce, text_or_empty

# Kana and Han are written without spaces, so each character is its own token.
_CJK_RANGES = r"぀-ヿ一-鿿"
# Only whitespace, punctuation and ASCII symbols are delimiters, so emoji, other symbols and combining marks are hashed.
_SEPARATORS = r"\s\x85\p{Z}\p{P}\p{Punct}"
WORD_PATTERN = rf"[^{_SEPARATORS}{_CJK_RANGES}]+|[{_CJK_RANGES}]"
CHARACTER_PATTERN = rf"[^{_SEPARATORS}]"

_POSITION_MASK = (1 << 31) - 1


def add_fingerprints(
    docs: DataFrame, gram: int = 3, window: int = 6, token: str = WORD_PATTERN
) -> DataFrame:
    """Add the :func:`fingerprint` of each full ``text``, replacing any column of that name. No rows are dropped."""
    return docs.withColumn("fingerprint", fingerprint(col("text"), gram, window, token))


def fingerprint(
    text: Column, gram: int = 3, window: int = 6, token: str = WORD_PATTERN
) -> Column:
    """Return a text's selected n-grams in order, as structs of a 64-bit ``hash`` and a 0-based token ``position``.

    Tokens are the matches of the regex ``token`` in the lowercased text. A text shorter than ``gram`` is treated
    as one n-gram, and one shorter than a window as one window. Null or token-free text gives an empty array.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")
    tokens = regexp_extract_all(lower(text_or_empty(text)), lit(token), 0)
    ngram_hashes = bind_once(
        transform(tokens, lambda x: xxhash64(x)),
        lambda hashes: rolling_hashes(hashes, gram),
    )
    return bind_once(ngram_hashes, lambda hashes: winnow(hashes, window))


def rolling_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute the cyclic polynomial hash of every n-gram of ``gram`` token hashes.

    Sliding forward by one token gives ``rotate(hash, 1) ^ rotate(outgoing, gram) ^ incoming``. Spark has no
    array scan, so all n-grams are hashed together, one token offset at a time.
    """
    num_ngrams = _count_windows(size(token_hashes), gram)
    hashes = F.slice(token_hashes, 1, num_ngrams)
    for start in range(2, gram + 1):
        hashes = zip_with(
            hashes, F.slice(token_hashes, start, num_ngrams), _extend_hash
        )
    return hashes


def winnow(hashes: Column, window: int) -> Column:
    """Select each window's minimum hash and its position, deduplicated across windows. Ties go to the rightmost.

    Hashes are compared by their high 33 bits. The low bits hold the inverted position, so a single
    integer minimum handles both the ordering and the tie-break.
    """
    sort_keys = transform(
        hashes, lambda value, index: value.bitwiseOR(lit(_POSITION_MASK)) - index
    )
    window_minima = F.slice(
        sliding_reduce(sort_keys, window, least),
        1,
        _count_windows(size(hashes), window),
    )

    def decode_key(key: Column) -> Column:
        position = (_POSITION_MASK - key.bitwiseAND(lit(_POSITION_MASK))).cast("int")
        return struct(hashes[position].alias("hash"), position.alias("position"))

    return transform(array_distinct(window_minima), decode_key)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(
        try_divide(intersection_size, size(array_union(left["hash"], right["hash"]))),
        lit(1.0),
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated ``HASH:position`` pairs, with hex hashes and decimal positions."""
    return array_join(
        transform(
            entries,
            lambda entry: concat_ws(":", F.hex(entry["hash"]), entry["position"]),
        ),
        ",",
    )


def _count_windows(array_size: Column, window_size: int) -> Column:
    """Count the sliding windows in an array. A non-empty array shorter than the window counts as one."""
    return greatest(array_size - (window_size - 1), least(array_size, lit(1)))


def _extend_hash(so_far: Column, token: Column) -> Column:
    """Extend a rolling hash by one token, or return it unchanged if the token is null (past the end of the text)."""
    return coalesce(
        shiftleft(so_far, 1)
        .bitwiseOR(shiftrightunsigned(so_far, 63))
        .bitwiseXOR(token),
        so_far,
    )
