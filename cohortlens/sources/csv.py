"""CSV export with an upper-case header, no row index and standard quoting.

Each output is a folder of part files in row order. A small result produces a single part file.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit

from cohortlens.sources.storage import (
    escape_glob,
    rename_children,
    repartition_across_cores,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Characters that would allow path traversal through a source name, or that file systems reject.
_UNSAFE_PATH_CHARS = re.compile(r"[/\\:\x00-\x1f]")


def build_result_name(cohort_id: int | str, source_name: str, result_type: str) -> str:
    """Build the output name for a cohort, source and result type."""
    return f"{cohort_id}_{source_name}_{result_type}.csv"


def write_csv(
    df: DataFrame, folder: str, name: str, sort_columns: Sequence[str] = ()
) -> None:
    """Overwrite one CSV output. Nulls are written as 0."""
    sorted_df = df.orderBy(*sort_columns) if sort_columns else df
    _build_writer(sorted_df, null="0").csv(f"{folder}/{_escape_path_segment(name)}")


def read_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a CSV output with every column as a string."""
    path = escape_glob(f"{folder}/{_escape_path_segment(name)}")
    # Read the header separately: when inferring it in multi-line mode, Spark treats even an escaped path as a glob.
    schema = spark.read.csv(path, **_CSV_OPTIONS).schema
    return spark.read.csv(path, schema, multiLine=True, **_CSV_OPTIONS)


def write_csv_per_cohort(
    df: DataFrame,
    folder: str,
    source_name: str,
    result_type: str,
    sort_columns: Sequence[str],
    null: str = "0",
) -> list[str]:
    """Overwrite ``folder`` with one CSV output per cohort, and return the output names.

    A single Spark job writes all cohorts, then the partition folders are renamed to the output names.
    """
    sorted_df = repartition_across_cores(
        df, "cohort_definition_id"
    ).sortWithinPartitions("cohort_definition_id", *sort_columns)
    writer = _build_writer(sorted_df, null).option("partitionOverwriteMode", "static")
    writer.partitionBy("COHORT_DEFINITION_ID").csv(folder)
    suffix = _escape_path_segment(build_result_name("", source_name, result_type))
    return rename_children(df.sparkSession, folder, "COHORT_DEFINITION_ID=", suffix)


def describe_csv(
    spark: SparkSession, folder: str, name: str, measure_column: str
) -> DataFrame:
    """Read a CSV output and summarize it in one row: name, header, row count and the sum of ``measure_column``."""
    df = read_csv(spark, folder, name)
    return df.agg(
        lit(name).alias("file_name"),
        lit(",".join(df.columns)).alias("header"),
        expr("count(*) AS row_count"),
        expr(f"coalesce(sum(double({measure_column.upper()})), 0D) AS measure_sum"),
    )


def _build_writer(df: DataFrame, null: str) -> DataFrameWriter:
    renamed_df = df.toDF(*(name.upper() for name in df.columns))
    return renamed_df.write.mode("overwrite").options(nullValue=null, **_CSV_OPTIONS)


def _escape_path_segment(name: str) -> str:
    return _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match.group()):02X}", name)
