"""Secret detection in text, using regex patterns and a compression-based check of strings near sensitive keywords.

A random key is incompressible in any context, while an identifier or a placeholder repeats content from
the surrounding code or from a list of common identifiers. Both are used as a Zstandard dictionary, and
a candidate is reported if its compressed size is still close to its original length.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from cohortlens.llm.batches import apply_text_kernel

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
# Keywords indicating that the text after them may contain a secret.
_SENSITIVE_KEYWORD_PATTERN = re.compile(
    r"passw|passphrase|pwd|secret|token|key|credential|authoriz|auth\b|bearer|private|signature|session|cookie",
    re.IGNORECASE | re.ASCII,
)
# Words joined in snake, kebab, dotted, path or camel style, which a key generator is unlikely to produce.
_WORD_SEQUENCE_PATTERN = re.compile(
    r"(?:[_./-]*(?:[A-Z]?[a-z]{2,}(?![a-z])|[A-Z]{2,}(?![A-Za-z])))+\d{0,4}"
)
# A literal or escaped line break, including the quotes, indentation and comment markers around it in source code.
_LINE_BREAK_PATTERN = re.compile(
    r"""(?:\\[rn])*[ \t"',+\\]*(?:\r\n?|\n)(?:[ \t"'#>*]|[+/-]+[ \t])*|(?:\\r)?\\n"""
)
_WHOLE_LINE_PATTERN = re.compile(
    r"""([A-Za-z0-9+/_-]+)(={0,2})(?=[ \t]*(?:[\r\n\\"']|$))"""
)
# The BEGIN line and headers of an ASCII-armoured key. Headers can push the key body beyond the keyword search window.
_ARMOUR_HEADER_PATTERN = re.compile(
    r"PRIVATE KEY(?: BLOCK)?-----\s+(?:[A-Za-z-]+: [^\n]*\n\s*)+"
)
# This level finds three-character matches, and the chunk length is below the threshold for entropy coding literals.
_COMPRESSION_LEVEL = 14
_PART_LENGTH = 30

# Identifiers, placeholders and long words that commonly appear in place of a secret.
COMMON_IDENTIFIERS = (
    "access_key_id",
    "access_token",
    "application/json",
    "application/x-www-form-urlencoded",
    "authorization_code",
    "base64.b64decode",
    "changeme",
    "client_credentials",
    "client_secret",
    "example.com",
    "os.environ.get",
    "pbkdf2_hmac_sha256",
    "placeholder",
    "private_key_file",
    "process.env.",
    "refresh_token",
    "secret_access_key",
    "your_api_key_here",
    "characterization",
    "internationalization",
    "misconfiguration",
    "misunderstanding",
    "responsibilities",
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("novelty", pa.float64()),
        ]
    )
)


class SecretSpan(NamedTuple):
    """A detected secret, as code point offsets with an exclusive end. ``novelty`` is set only for kind ``novel``."""

    kind: str
    start: int
    end: int
    novelty: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """A configurable scanner that detects and redacts secrets.

    A candidate is a run of at least ``min_length`` key characters that starts within ``reach``
    characters after a sensitive keyword, or on the line after a candidate that ends at a line break; the
    last line of such a wrapped key may be shorter. Identifiers made of words shorter than ``min_length``
    are excluded. A candidate is reported if it adds at least ``min_novelty`` compressed bytes per
    character, using ``identifiers`` and ``context`` characters on each side as the compression dictionary.
    """

    identifiers: tuple[str, ...] = COMMON_IDENTIFIERS
    min_length: int = 16
    reach: int = 48
    context: int = 512
    min_novelty: float = 0.7

    def scan(self, text: str) -> list[SecretSpan]:
        """Return all secret spans, sorted by start and kind. Candidates covered by pattern matches are skipped."""
        spans = [
            SecretSpan("assign", *m.span())
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        ]
        spans += [
            SecretSpan("access", *m.span()) for m in _ACCESS_KEY_PATTERN.finditer(text)
        ]
        spans += [SecretSpan("hex", *m.span()) for m in _HEX_PATTERN.finditer(text)]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for start, end in self._candidates(text):
            if (
                not all(covered[start:end])
                and (novelty := self.novelty(text, start, end)) >= self.min_novelty
            ):
                spans.append(SecretSpan("novel", start, end, novelty))
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character of ``text[start:end]``, given its context and ``identifiers``.

        Other occurrences of the candidate are removed from the context, so that a repeated key is still detected.
        A long candidate is measured in chunks too short for entropy coding, which would otherwise make
        a small alphabet look like repetition; each chunk's dictionary also includes the tail of the preceding chunks.
        """
        candidate = text[start:end]
        context_text = (
            text[max(0, start - self.context) : start] + text[end : end + self.context]
        )
        identifier_text = " ".join(self.identifiers)
        base_dictionary = f"{identifier_text} {identifier_text.upper()} {context_text.replace(candidate, '')} "
        compressed_size = 0
        for offset in range(0, len(candidate), _PART_LENGTH):
            dictionary_bytes = (
                base_dictionary + candidate[max(0, offset - self.context) : offset]
            ).encode()
            compressed_size += _marginal_compressed_size(
                dictionary_bytes, candidate[offset : offset + _PART_LENGTH].encode()
            )
        return compressed_size / len(candidate)

    def redact(self, text: str, replacement: str) -> str:
        """Replace each detected secret with ``replacement``, merging overlapping spans."""
        parts, last_end = [], 0
        for span in self.scan(text):
            if span.start >= last_end:
                parts += [text[last_end : span.start], replacement]
            last_end = max(last_end, span.end)
        return "".join(parts) + text[last_end:]

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        header_ends = {header.end() for header in _ARMOUR_HEADER_PATTERN.finditer(text)}
        next_line_start = -1
        for match in re.finditer(
            rf"[A-Za-z0-9+/_.-]{{{self.min_length - 1},}}[A-Za-z0-9+/_-]={{0,2}}", text
        ):
            start, end = match.span()
            is_continuation = start <= next_line_start or start in header_ends
            if not is_continuation and not _SENSITIVE_KEYWORD_PATTERN.search(
                text, max(0, start - self.reach), start
            ):
                continue
            if self._is_name(match[0]) and not _is_followed_by_armour_footer(text, end):
                continue
            yield start, end
            if line_break := _LINE_BREAK_PATTERN.match(text, end):
                next_line_start = line_break.end()
                yield from self._short_last_line(text, next_line_start, is_continuation)

    def _short_last_line(
        self, text: str, start: int, is_continuation: bool
    ) -> Iterator[tuple[int, int]]:
        """Yield the span of the line at ``start`` if it is too short to be a candidate but looks like the end of a key."""
        line = _WHOLE_LINE_PATTERN.match(text, start)
        # The "n" of an escaped newline counts toward the length of the run that follows it.
        if not line or len(line[1]) + (text[start - 1] == "n") >= self.min_length:
            return
        if _is_followed_by_armour_footer(text, line.end()) or (
            (is_continuation or line[2]) and not self._is_name(line[1])
        ):
            yield line.span()

    def _is_name(self, candidate: str) -> bool:
        """Check whether a candidate consists of joined words. A single-case run of ``min_length`` letters is not a word."""
        long_run_pattern = rf"[a-z]{{{self.min_length}}}|[A-Z]{{{self.min_length}}}"
        return not re.search(long_run_pattern, candidate) and bool(
            _WORD_SEQUENCE_PATTERN.fullmatch(candidate)
        )


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` column with the spans detected in the full ``text``, as structs of kind, start, end and novelty.

    Rows are scanned independently without a shuffle, so duplicate rows are preserved. A null or empty text
    yields an empty array. Other columns pass through, except that an existing ``secrets`` column is replaced.
    """

    def kernel(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array(
                [scanner.scan(text) for text in texts.to_pylist()], _SPANS_ARROW_TYPE
            )

    return docs.withColumn("secrets", apply_text_kernel(kernel, _SPANS_SCHEMA, "text"))


def redacted(
    text: Column,
    scanner: SecretScanner = SecretScanner(),
    replacement: str = "[REDACTED]",
) -> Column:
    """Return ``text`` with each secret replaced by ``replacement``. Nulls and texts without secrets are unchanged."""

    def kernel(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array(
                [scanner.redact(value, replacement) for value in texts.to_pylist()],
                pa.string(),
            )

    return when(text.isNotNull(), apply_text_kernel(kernel, "string", text))


def _is_followed_by_armour_footer(text: str, end: int) -> bool:
    line_break = _LINE_BREAK_PATTERN.match(text, end)
    return bool(line_break) and text.startswith("-----END", line_break.end())


def _marginal_compressed_size(dictionary_bytes: bytes, chunk: bytes) -> int:
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary
    )
    return len(compressor.compress(chunk)) - len(compressor.compress(b""))
