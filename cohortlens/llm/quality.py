"""Quality rules kept as a ledger of measurements and failure bits, in built-in functions only.

The texts are read once, by :func:`build_ledger`. Policies and ablations need only the bits, so a new
policy costs a scan of one integer column of the stored ledger.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortlens.llm.frames import bind_once, sliding_reduce, text_or_empty

_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRule:
    """A SQL condition on the measurements under which a document fails. Stored ledgers rely on its ``bit``."""

    bit: int
    name: str
    fails: str


TOO_SHORT = QualityRule(0, "too_short", "n_words < 20")
REPEATED_PASSAGES = QualityRule(
    1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"
)
EXCESS_SYMBOLS = QualityRule(2, "symbols", "4 * n_symbols > n_words")
EXCESS_UPPERCASE = QualityRule(3, "shouting", "2 * n_capitals > n_letters")
FEW_LETTERS = QualityRule(4, "few_letters", "2 * n_letters < word_chars")
REPEATED_LINES = QualityRule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
WORD_LENGTH = QualityRule(
    6, "word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
)
FEW_DISTINCT_WORDS = QualityRule(
    7, "few_distinct_words", "n_distinct_words * n_distinct_words < 4 * n_words"
)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    EXCESS_SYMBOLS,
    EXCESS_UPPERCASE,
    FEW_LETTERS,
    REPEATED_LINES,
    WORD_LENGTH,
    FEW_DISTINCT_WORDS,
)


@dataclass(frozen=True)
class FilterPolicy:
    """A named version of what to keep: no ``fatal`` rule may fail, and at most ``tolerated`` of the ``minor`` ones."""

    version: str
    fatal: tuple[QualityRule, ...]
    minor: tuple[QualityRule, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Whether a document with these failure bits is kept."""
        sound = failures.bitwiseAND(_rules_bitmask(self.fatal)) == 0
        return sound & (
            bit_count(failures.bitwiseAND(_rules_bitmask(self.minor))) <= self.tolerated
        )


BASE_POLICY = FilterPolicy("v1", fatal=(TOO_SHORT, REPEATED_PASSAGES))
CURRENT_POLICY = FilterPolicy(
    "v2",
    fatal=(*BASE_POLICY.fatal, EXCESS_SYMBOLS, EXCESS_UPPERCASE, FEW_DISTINCT_WORDS),
    minor=(FEW_LETTERS, REPEATED_LINES, WORD_LENGTH),
    tolerated=1,
)


def compute_quality_metrics(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """For every row its ``doc_id``, the :func:`measurements` of its whole ``text``, and ``failures``, a bit per rule.

    There is no shuffle. A null text measures 0 throughout, like the empty one, and is too short.
    Repeated rows and null ids stay as they are, and other columns are ignored.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    flags = (
        when(expr(rule.fails), _rules_bitmask([rule])).otherwise(0) for rule in rules
    )
    measured = docs.select("doc_id", inline(array(compute_text_stats(text_or_empty()))))
    return measured.withColumn(
        "failures", reduce(Column.bitwiseOR, flags, _rules_bitmask([]))
    )


def apply_policy(ledger: DataFrame, policy: FilterPolicy = CURRENT_POLICY) -> DataFrame:
    """Add or replace the verdict ``kept`` and the ``policy`` version that gave it."""
    return ledger.withColumns(
        {"kept": policy.keeps(col("failures")), "policy": lit(policy.version)}
    )


def ablate_rules(ledger: DataFrame, policy: FilterPolicy = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy contributes, from the counts of the distinct bit patterns.

    Per rule: the documents ``failing`` it, those that would be ``recovered`` without it, and the bits of
    the rules that fail ``always_with`` and ``ever_with`` it (null if it never fails). An empty ledger gives no rows.
    """
    rules = [
        struct(lit(rule.name).alias("rule"), _rules_bitmask([rule]).alias("mask"))
        for rule in policy.fatal + policy.minor
    ]
    failures, mask = col("failures"), col("mask")
    failed = failures.bitwiseAND(mask) != 0
    others = failures.bitwiseAND(bitwise_not(mask))
    return (
        ledger.groupBy("failures")
        .count()
        .select("*", inline(array(*rules)))
        .groupBy("rule")
        .agg(
            F.sum(when(failed, col("count")).otherwise(0)).alias("failing"),
            F.sum(
                when(
                    policy.keeps(others) & ~policy.keeps(failures), col("count")
                ).otherwise(0)
            ).alias("recovered"),
            bit_and(when(failed, others)).alias("always_with"),
            bit_or(when(failed, others)).alias("ever_with"),
        )
    )


def compute_text_stats(text: Column) -> Column:
    """A struct of counts over a text that is not null. Words are separated by ASCII white space.

    ``word_chars`` counts the code points in words, ``n_symbols`` those among ``#*$%&|<>``. Lines count only
    if they have a word, and ``n_dup_lines`` are those equal to an earlier one. ``n_repeat_words`` counts the
    words in runs of eight that occur more than once, the first occurrence included.
    """

    def count_of(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def counts(words: Column, word_chars: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_of(r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_letters": word_chars - count_of(r"[^\p{L}\s\p{M}]"),
            "n_capitals": count_of(r"\p{Lu}"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    def from_parts(parts: Column) -> Column:
        hashed_words = transform(array_remove(parts, ""), lambda word: xxhash64(word))
        word_chars = length(text) - (size(parts) - 1)
        worded_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        )
        return bind_once(
            hashed_words,
            lambda words: bind_once(
                worded_lines, lambda lines: counts(words, word_chars, lines)
            ),
        )

    # Splitting at one plain character is several times faster than matching words.
    return bind_once(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), from_parts)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in windows that occur twice. Only texts that have such a window pay for sorting."""
    whole_windows = greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    hashed = F.slice(sliding_reduce(words, _REPEAT_WINDOW, xxhash64), 1, whole_windows)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                get(ordered, at - 1)["hash"], get(ordered, at + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        fresh = transform(
            found,
            lambda start, at: least(start - get(found, at - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(fresh, lit(0), lambda total, count: total + count)

    def count(windows: Column) -> Column:
        ordered = sort_array(
            transform(
                windows, lambda one, at: struct(one.alias("hash"), at.alias("start"))
            )
        )
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(
            bind_once(bind_once(ordered, repeated_starts), covered)
        )

    return bind_once(hashed, count)


def _rules_bitmask(rules: Sequence[QualityRule]) -> Column:
    return lit(sum({1 << rule.bit for rule in rules})).cast("long")
