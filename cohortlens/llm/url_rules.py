"""URL filtering with curated rules and association rules mined from labelled URLs.

Everything runs in the JVM, using built-in functions and MLlib's FP-growth. Rules are matched against
distinct URLs and distinct token sets, so a popular host costs no more than a rare one.
"""

import string
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_union,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from cohortlens.llm.frames import (
    nest_columns,
    indices,
    bind_once,
    text_or_empty,
    unnest_columns,
)
from cohortlens.operators.skew import lookup_join, salted_join
from cohortlens.sources.storage import checkpoint

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_REPEATS_PER_TASK = 100_000
# The broadcast threshold is in bytes because URLs can be any length, so a row count does not bound the size.
BROADCAST_BYTES = 32 << 20

# Host name keywords that indicate gambling, drug sales, adult content, spam and advertising networks.
SEED_TERMS = (
    "casino",
    "bets",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased; empty if there is none."""
    host = regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def extract_url_tokens(host: Column, path: Column) -> Column:
    """Tokenize a host and path into sorted, distinct alphabetic tokens of the form ``host:word`` and ``path:word``."""

    def tokenize(part: Column, prefix: str) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(prefix), word))

    return sort_array(array_union(tokenize(host, "host:"), tokenize(path, "path:")))


def build_curated_rules(spark: SparkSession, verdicts: dict[str, str]) -> DataFrame:
    """Build a ``rule`` and ``verdict`` DataFrame from a small mapping such as ``{"example.com/ads/": "block"}``."""
    if not set(verdicts.values()) <= {"allow", "block"}:
        raise ValueError("a verdict is allow or block")
    entries = array(
        *(struct(lit(rule), lit(verdict)) for rule, verdict in verdicts.items())
    )
    return spark.sql("SELECT 1").select(
        inline(entries.cast("array<struct<rule: string, verdict: string>>"))
    )


def assign_weak_labels(
    pages: DataFrame, terms: Sequence[str] = SEED_TERMS
) -> DataFrame:
    """Weakly label an unreviewed crawl: a ``url`` is ``blocked`` if its host contains a seed term as a word.

    Mining these labels finds the other tokens and itemsets that co-occur with the seed terms.
    """
    host_words = regexp_extract_all(extract_host(col("url")), lit(r"\p{L}+"), 0)
    return pages.select(
        "url",
        arrays_overlap(host_words, lit(list(terms)).cast("array<string>")).alias(
            "blocked"
        ),
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.0,
    min_confidence: float = 0.95,
    min_count: int = 3,
    width: int = 10,
) -> DataFrame:
    """Mine ``url`` token itemsets that predict ``blocked``, as ``items``, ``support``, ``confidence`` and ``anchor``.

    FP-growth finds the itemsets that occur in at least ``min_count`` blocked rows, which are then counted over
    all rows. An itemset is kept if it reaches ``min_confidence`` and contains no shorter rule. ``anchor`` is a
    rule's rarest token and serves as its index key. ``min_support`` also requires a fraction of all blocked rows;
    it is disabled by default because one large host would otherwise suppress the rules for smaller ones.

    A frequent URL has exponentially many itemsets, so only its ``width`` highest-confidence tokens are passed
    to FP-growth, and URLs with more tokens are also searched level-wise. The resulting rules do not depend on
    ``width``. Unlabelled rows are ignored, and duplicate rows are counted.
    """
    url = col("url")
    blocked = col("blocked").cast("boolean")
    baskets = checkpoint(
        labelled.filter(blocked.isNotNull())
        .groupBy(
            extract_url_tokens(extract_host(url), extract_path(url)).alias("tokens")
        )
        .agg(count("*").alias("seen"), count_if(blocked).alias("support"))
    )
    total_blocked = baskets.agg(F.sum("support")).first()[0] or 0
    support_threshold = max(min_count, min_support * total_blocked, 1)
    is_frequent = col("support") >= support_threshold
    is_confident = col("support") / col("seen") >= min_confidence
    tokens = checkpoint(
        _sum_counts(_explode_tokens(baskets), "token").filter(is_frequent)
    )
    if tokens.isEmpty():
        return _itemsets_to_rules(_build_singleton_itemsets(tokens))

    # A token that is a rule on its own cannot be part of another minimal rule, so exclude it from larger itemsets.
    ranked_baskets = checkpoint(
        _rank_basket_tokens(baskets, tokens.filter(~is_confident))
    )
    fp_growth = FPGrowth(
        itemsCol="items", minSupport=min(1.0, (support_threshold - 0.5) / total_blocked)
    )
    candidates = checkpoint(
        fp_growth.fit(_build_transactions(ranked_baskets, width))
        .freqItemsets.select(
            sort_array("items").alias("items"), explode("items").alias("token")
        )
        .join(tokens, "token")
        .groupBy("items")
        .agg(F.min(struct("seen", "token")).alias("rarest"))
    )
    wide_baskets = ranked_baskets.filter(size("tokens") > width).select("tokens")
    levels = _generate_candidate_itemsets(
        _build_singleton_itemsets(tokens),
        wide_baskets,
        baskets,
        is_frequent,
        is_confident,
    )
    base_itemsets = _build_singleton_itemsets(tokens).unionByName(
        _count_itemset_support(baskets, candidates)
    )
    itemsets = reduce(lambda acc, level: acc.unionByName(level), levels, base_itemsets)
    rules = checkpoint(
        _itemsets_to_rules(itemsets.filter(is_frequent & is_confident)).distinct()
    )
    redundant_rules = _match_mined_rules(
        rules.selectExpr("items AS tokens"), rules
    ).filter("size(items) < size(tokens)")
    return checkpoint(
        rules.join(redundant_rules.selectExpr("tokens AS items"), "items", "left_anti")
    )


def classify_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` to every row, replacing columns of those names.

    A curated rule ``host/path`` matches that host and its subdomains by path prefix. The longest match wins;
    ties go to ``block`` over ``allow``, then to the lexicographically last rule. With no curated match, a URL
    is blocked if it contains all tokens of a mined rule, and the highest-confidence match is reported; otherwise
    it is allowed. A null or malformed URL has an empty host and path, and is allowed. Duplicate rows are preserved.
    """
    url = col("url")
    rows = nest_columns(pages, host=extract_host(url), path=extract_path(url))
    host_paths = checkpoint(rows.select("host", "path").distinct())
    curated_matches = _match_curated_rules(host_paths, curated_rules).selectExpr(
        "host", "path", "struct(length(rule), verdict, rule) AS curated"
    )
    mined_matches = _match_mined_rules(
        host_paths.withColumn("tokens", extract_url_tokens(col("host"), col("path"))),
        mined_rules,
    ).selectExpr("host", "path", "struct(confidence, support, items) AS mined")
    best_matches = checkpoint(
        curated_matches.unionByName(mined_matches, allowMissingColumns=True)
        .groupBy("host", "path")
        .agg(F.max("curated").alias("curated"), F.max("mined").alias("mined"))
    )
    classified = _join_on_string_keys(
        rows, best_matches, ["host", "path"], "left"
    ).withColumns(
        {
            "rule": col("curated.rule"),
            "verdict": expr(
                "coalesce(curated.verdict, if(mined IS NULL, 'allow', 'block'))"
            ),
            "mined_rule": array_join("mined.items", " & "),
        }
    )
    return unnest_columns(classified, "host", "path", "rule", "verdict", "mined_rule")


def _sum_counts(baskets: DataFrame, *keys: str) -> DataFrame:
    return baskets.groupBy(*keys).agg(
        F.sum("seen").alias("seen"), F.sum("support").alias("support")
    )


def _build_singleton_itemsets(tokens: DataFrame) -> DataFrame:
    """Convert each token to a 1-itemset with ``items``, ``rarest`` (count and token), ``seen`` and ``support``."""
    return tokens.selectExpr(
        "array(token) AS items", "struct(seen, token) AS rarest", "seen", "support"
    )


def _count_itemset_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the rows (``seen``) and the blocked rows (``support``) that contain each candidate itemset."""
    return _sum_counts(
        _match_mined_rules(
            baskets, candidates.withColumn("anchor", col("rarest.token"))
        ),
        *candidates.columns,
    )


def _itemsets_to_rules(itemsets: DataFrame) -> DataFrame:
    return itemsets.selectExpr(
        "items", "support", "support / seen AS confidence", "rarest.token AS anchor"
    )


def _generate_candidate_itemsets(
    level: DataFrame,
    wide_baskets: DataFrame,
    baskets: DataFrame,
    is_frequent: Column,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield the itemsets in ``wide_baskets`` that could be minimal rules, one size at a time, starting at ``level``.

    Every proper subset of a minimal rule is frequent, is not itself a rule, and matches fewer rows than its own
    subsets. Only such itemsets are extended, so tokens that always co-occur cause no combinatorial explosion.
    """
    if wide_baskets.isEmpty():
        return
    while not level.isEmpty():
        yield level
        candidates = checkpoint(
            _match_mined_rules(
                wide_baskets,
                level.filter(~is_confident).withColumn("anchor", col("rarest.token")),
            )
            .select(
                "items",
                "rarest",
                "seen",
                explode(array_except("tokens", "items")).alias("token"),
            )
            .distinct()
            .groupBy(sort_array(array_append("items", col("token"))).alias("items"))
            .agg(
                F.min("rarest").alias("rarest"),
                F.min("seen").alias("narrowest"),
                count("*").alias("parts"),
            )
            .filter("parts = size(items)")
            .drop("parts")
        )
        level = checkpoint(
            _count_itemset_support(baskets, candidates)
            .filter(is_frequent)
            .filter("seen < narrowest")
            .drop("narrowest")
        )


def _rank_basket_tokens(baskets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Restrict the baskets of blocked URLs to the given ``tokens``, ordered by descending confidence."""
    token_ranks = tokens.selectExpr("token", "struct(-support / seen, token) AS ranked")
    return (
        _join_on_string_keys(
            _explode_tokens(baskets.filter("support > 0")),
            token_ranks,
            ["token"],
            "left",
        )
        .groupBy("tokens", "support")
        .agg(sort_array(collect_list("ranked")).alias("ranked"))
        .selectExpr("ranked.token AS tokens", "support")
    )


def _build_transactions(ranked_baskets: DataFrame, width: int) -> DataFrame:
    """Build one ``items`` row per blocked URL. FP-growth takes no weights, so baskets are replicated across tasks."""
    return (
        ranked_baskets.withColumn("items", F.slice("tokens", 1, width))
        .selectExpr(
            "items",
            "support",
            f"explode(sequence(1, support, {_REPEATS_PER_TASK})) AS first",
        )
        .repartition("items", "first")
        .selectExpr(
            "items",
            f"explode(sequence(first, least(support, first + {_REPEATS_PER_TASK - 1})))",
        )
        .select("items")
    )


def _explode_tokens(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("token", explode_outer("tokens"))


def _match_mined_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules it contains, using an inverted index on ``anchor`` to limit the candidates."""
    candidates = _join_on_string_keys(
        baskets.withColumn("anchor", explode("tokens")), rules, ["anchor"], "inner"
    )
    return candidates.filter(size(array_except("items", "tokens")) == 0)


def _match_curated_rules(host_paths: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Join each host and path to its matching curated rules, skipping domain suffixes deeper than every rule."""
    rules = (
        curated_rules.select("rule", "verdict")
        .dropna()
        .withColumn("domain", substring_index("rule", "/", 1))
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 0

    def build_suffixes(labels: Column) -> Column:
        depths = indices(least(size(labels), lit(max_depth)))
        return transform(
            depths, lambda n: array_join(F.slice(labels, -n - 1, n + 1), ".")
        )

    domains = host_paths.withColumn(
        "domain", explode(bind_once(split("host", r"\."), build_suffixes))
    )
    candidates = _join_on_string_keys(domains, rules, ["domain"], "inner")
    return candidates.filter("startswith(path, substr(rule, length(domain) + 1))")


def _join_on_string_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on string keys via their hash: broadcast the lookup if its measured size allows, otherwise salt hot keys."""
    key_hash = xxhash64(*keys)
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    lookup = lookup.withColumn("text_hash", key_hash).withColumnsRenamed(key_aliases)
    lookup_bytes = (
        lookup.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0] or 0
    )
    join_fn = lookup_join if lookup_bytes <= BROADCAST_BYTES else salted_join
    joined = join_fn(
        rows.withColumn("text_hash", key_hash), lookup, "text_hash", how, join_condition
    )
    return joined.drop("text_hash", *key_aliases.values())
