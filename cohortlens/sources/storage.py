"""Helpers for output folders, Parquet tables and checkpoints on durable storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark).rstrip('/')}/cohortlens-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable cleanup of each step's shuffle files as soon as its result is materialized.

    Otherwise they remain until garbage collection, and a multi-step pipeline needs disk space for all of
    them at once. Build lazy DataFrames outside the block, or every action on them recomputes their shuffles.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition aggregated rows by key across all cores.

    Use this when cost scales with the number of keys rather than data size, such as writing a file or fitting
    a model per key. Adaptive query execution would otherwise coalesce the small partitions into one task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_table(
    df: DataFrame, path: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    _build_overwrite_writer(df).options(**options or {}).parquet(path)
    return _read_back(df, path)


def write_partitioned(
    df: DataFrame, path: str, partition_column: str, dynamic_overwrite: bool = False
) -> DataFrame:
    """Write a Parquet table partitioned by ``partition_column`` and read it back.

    With ``dynamic_overwrite``, only the partitions present in ``df`` are overwritten. Repartition
    by the partition column first, or every task writes a file to every partition.
    """
    mode = "dynamic" if dynamic_overwrite else "static"
    _build_overwrite_writer(df).option("partitionOverwriteMode", mode).partitionBy(
        partition_column
    ).parquet(path)
    return _read_back(df, path)


def replace_partition(
    df: DataFrame, path: str, partition_column: str, value: int
) -> DataFrame:
    """Overwrite one partition of a :func:`write_partitioned` table, even if ``df`` is empty, and return the table."""
    _build_overwrite_writer(df.drop(partition_column)).parquet(
        f"{path}/{partition_column}={value:d}"
    )
    return _read_back(df, path)


def write_bucketed(
    df: DataFrame, table: str, path: str, bucket_column: str, num_buckets: int
) -> DataFrame:
    """Overwrite a catalog table, bucketed and sorted by ``bucket_column``, and return it.

    Rebalancing prevents every task from writing to every bucket, while still splitting a bucket with a hot key.
    """
    (
        df.selectExpr("*", f"pmod(hash({bucket_column}), {num_buckets:d}) AS bucket")
        .hint("rebalance", "bucket")
        .drop("bucket")
        .write.mode("overwrite")
        .bucketBy(num_buckets, bucket_column)
        .sortBy(bucket_column)
        .saveAsTable(table, format="parquet", path=path)
    )
    return df.sparkSession.table(table)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    hadoop_path, fs = _get_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder."""
    hadoop_path, fs = _get_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_completed_tables(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of the tables in ``folder`` that match a glob pattern and have a ``_SUCCESS`` marker."""
    marker_glob, fs = _get_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}/_SUCCESS"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    ]


def rename_children(
    spark: SparkSession, folder: str, prefix: str, suffix: str
) -> list[str]:
    """Rename each ``<prefix><value>`` in ``folder`` to ``<value><suffix>`` and return the new names."""
    child_glob, fs = _get_hadoop_path(spark, f"{escape_glob(folder)}/{prefix}*")
    names = []
    for child in fs.globStatus(child_glob) or []:
        name = child.getPath().getName().removeprefix(prefix) + suffix
        if not fs.rename(
            child.getPath(), child.getPath().getParent().suffix(f"/{name}")
        ):
            raise OSError(f"could not create {folder}/{name}")
        names.append(name)
    return names


def _build_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite writer that forces the ``_SUCCESS`` marker, which restarts need and some clusters disable."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .selectExpr(*df.columns)
    )


def _get_hadoop_path(spark: SparkSession, path: str):
    """Return a Hadoop ``Path`` and its ``FileSystem``, for accessing HDFS and object stores from PySpark."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
