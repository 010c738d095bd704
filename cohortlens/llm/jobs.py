"""Jobs that run the operators with production settings on a folder of ``documents``, ``labels`` and ``pages``.

Each job takes a session and the folder, reads its tables in full, and returns one row per input row or
chunk. Large outputs, such as token ids, are reported as digests so that runs can be compared.
Rows with a null id belong to no fold: they are excluded from training and their ``held_out`` is null.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
    unhex,
    xxhash64,
)
from tokenizers import Tokenizer

from cohortlens.llm import (
    byte_bpe,
    language,
    packing,
    quality,
    secret_scan,
    sharding,
    toxicity,
    url_rules,
)
from cohortlens.llm.frames import text_or_empty
from cohortlens.llm.minhash import SimilarityConfig
from cohortlens.llm.near_duplicates import find_near_duplicates
from cohortlens.llm.tokenizing import resolve_tokenizer_path
from cohortlens.sources.storage import checkpoint

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SHARDS = 16
TOXICITY_THRESHOLD = 0.3
URL_VERDICTS = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for the exactly defined part of a job's result. Tests compare the job against it."""
    return (resources.files("cohortlens.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind, a digest of the pattern matches, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERN_KINDS),
        sha2(serialize_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("secrets")).alias("spans"),
        count_spans("novel"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and return each chunk's position."""
    return sequence_layout(_read_texts(spark, folder), tokenizer_dir)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute :func:`packed_sequences` for any documents. Each chunk carries a checksum instead of its token ids."""
    return packing.pack_chunks(
        _pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return :func:`sequence_layout` plus each chunk's ``ids``, as expected by ``packing.assemble_sequences``.

    Chunks are packed without their ids, which are joined back from a second scan of ``docs``. The ids are
    therefore shuffled once and never checkpointed, but ``docs`` must return the same rows on both scans.
    """
    doc_prefix = format_string("%s:", col("doc_id").cast("string")).cast("binary")
    chunks_df = _pieces(docs, tokenizer_dir).withColumn(
        "digest", unhex(sha2(concat(doc_prefix, "ids"), 256))
    )
    layout_df = packing.pack_chunks(chunks_df.drop("ids"), SEQUENCE_TOKENS)
    # Repartition before deduplicating so that the tokenizing tasks do not have to sort all the ids.
    ids_df = (
        chunks_df.select("digest", "ids")
        .repartition("digest")
        .dropDuplicates(["digest"])
    )
    return layout_df.join(ids_df.hint("merge"), "digest").drop("digest")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the curated rules, falling back to rules mined from hosts with a seed term."""
    pages_df = read_table(spark, folder, "pages").select("page_id", "url")
    mined_rules = url_rules.mine_rules(url_rules.assign_weak_labels(pages_df))
    return url_rules.classify_urls(
        pages_df, url_rules.build_curated_rules(spark, URL_VERDICTS), mined_rules
    ).drop("url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and verdicts under the base and current policies."""
    verdicts_df = quality.apply_policy(
        quality.compute_quality_metrics(_read_texts(spark, folder))
    )
    verdicts_df = verdicts_df.withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts_df.select(
        *leading_cols,
        *(name for name in verdicts_df.columns if name not in leading_cols),
    )


def language_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    return language.train_language_model(
        read_table(spark, folder, "documents").filter(~_is_language_holdout())
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. 20% of documents are ``held_out`` from training to measure accuracy."""
    predictions_df = language.identify_languages(
        _read_texts(spark, folder), language_model(spark, folder)
    )
    return predictions_df.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, folder), SimilarityConfig(words=3, threshold=0.85)
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, plus digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    tokenizer = byte_bpe.tokenizer_from_ranks(ranks)
    return byte_bpe.encode(
        _read_texts(spark, folder), tokenizer, offsets=False, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels outside the holdout set."""
    labels_df = read_table(spark, folder, "labels").filter(~_is_toxicity_holdout())
    return toxicity.train_toxicity_model(_read_texts(spark, folder), labels_df)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. 25% of documents are ``held_out`` from training to measure accuracy."""
    scored_df = toxicity.score_toxicity(
        _read_texts(spark, folder), toxicity_model(spark, folder)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts."""
    text = text_or_empty()
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("copy_of"),
    )
    return sharding.assign_shards(
        checkpoint(metadata_df), SHARDS, col("size"), col("copy_of")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    chunks_df = packing.tokenize_and_chunk(
        docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _is_language_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _is_toxicity_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
