"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory, whose
labelled documents are used to train the classifiers. Every stage except the last preserves its input
columns, regardless of their names. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cohortlens.llm import jobs
from cohortlens.llm.frames import nest_columns, unnest_columns
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.secret_scan import redacted
from cohortlens.session import build_session
from cohortlens.sources.storage import escape_glob, resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null text is scored as an empty string; duplicates are kept or dropped together."""
    return docs.filter(
        jobs.toxicity_model(spark, sf_dir).score("text") < jobs.TOXICITY_THRESHOLD
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous or whose text is null or contains no letters.

    Duplicates are kept or dropped together, and ``lang`` is left unchanged. If the corpus has no language
    labels to train on, every document containing a letter is kept.
    """
    prediction = jobs.language_model(spark, sf_dir).predict("text")
    return docs.filter(col("text").rlike(r"\p{L}")).filter(~prediction["ambiguous"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, linked by 80% five-word shingle similarity.

    Null ids sort last, exact duplicate rows are kept once, and all documents without words are kept.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are kept; those without secrets are unchanged."""
    redacted_text = col("clean")
    redacted_row = col("row").withField("text", redacted_text)
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length(redacted_text).cast(docs.schema["n_chars"].dataType)
        )
    scanned = nest_columns(docs, clean=redacted(col("text")))
    return unnest_columns(
        scanned.withColumn(
            "row",
            when(redacted_text != col("row.text"), redacted_row).otherwise(col("row")),
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per chunk with its position and token ``ids``.

    Null text is encoded as just the end-of-document token.
    """
    return jobs.packed_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written to a new Parquet table named after the stage and read back as the next input.
    If ``out_dir`` is not set, the tables are written to a new directory under ``spark.checkpoint.dir``.
    """
    folder = resolve_output_folder(spark, out_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(escape_glob(f"{folder}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("folder", help="where documents.parquet and labels.parquet are")
    parser.add_argument("out_dir", help="where to write the result of each stage")
    given = parser.parse_args()
    run(build_session(), given.folder, given.out_dir).show()
