"""Versioned Parquet tables.

Plain Parquet cannot be updated in place or overwritten by a query that reads it. Each version is
therefore written to its own folder and becomes visible once it has a ``_SUCCESS`` marker. An update
reads only earlier versions, so retrying it after a failure is idempotent. Old versions are never
deleted here; expire them with the storage system's retention policy.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from cohortlens.functions.columns import sum_columns
from cohortlens.operators.skew import lookup_join
from cohortlens.sources.storage import (
    checkpoint,
    list_completed_tables,
    escape_glob,
    write_table,
)

_VERSION_PREFIX = "version-"
# Parquet stores min/max statistics per page, so small pages let a reader skip nearly all of a sorted file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}
_MAX_IN_LIST_IDS = 10_000
_MAX_ID_RANGES = 128


class VersionedTable:
    """Numbered version folders that share a schema. The caller decides whether each is a full snapshot or a delta."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self.empty = spark.createDataFrame([], schema).limit(0)

    def versions(self, before: int | None = None) -> list[int]:
        """List the committed versions in ascending order."""
        committed = (
            int(name.removeprefix(_VERSION_PREFIX))
            for name in list_completed_tables(
                self.spark, self.path, f"{_VERSION_PREFIX}*"
            )
        )
        return sorted(
            version for version in committed if before is None or version < before
        )

    def write(
        self, version: int, df: DataFrame, options: dict[str, str] | None = None
    ) -> DataFrame:
        """Write or overwrite one version and read it back."""
        return write_table(
            df.select(self.empty.columns), self._folder(version), options
        )

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the union of the given versions."""
        if not versions:
            return self.empty
        folders = [escape_glob(self._folder(version)) for version in versions]
        return self.spark.read.schema(self.empty.schema).parquet(*folders)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version, which is the full table if each version is a snapshot."""
        return self.read(self.versions(before)[-1:])

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:08d}"


class RunningTotals(VersionedTable):
    """Snapshots of integer totals by key. A row is dropped when all its totals are 0."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        total_columns: Sequence[str],
    ):
        super().__init__(
            spark,
            path,
            ", ".join([key_schema, *(f"{name} bigint" for name in total_columns)]),
        )
        self.keys = self.empty.columns[: -len(total_columns)]
        self.totals = total_columns

    def update(
        self, version: int, added_df: DataFrame, retracted_df: DataFrame | None = None
    ) -> DataFrame:
        """Write and return the totals before ``version``, plus ``added_df``, minus ``retracted_df``."""
        combined_df = self.latest(before=version).unionByName(added_df)
        if retracted_df is not None:
            combined_df = combined_df.union(
                retracted_df.selectExpr(
                    *self.keys, *(f"-{name}" for name in self.totals)
                )
            )
        any_nonzero = " OR ".join(f"{name} <> 0" for name in self.totals)
        return self.write(
            version,
            combined_df.groupBy(self.keys)
            .agg(*sum_columns(*self.totals))
            .filter(any_nonzero),
        )


class BatchIdFilter:
    """Filters tables that are sorted by id to the ids present in a batch."""

    def __init__(self, batch_df: DataFrame, column: str):
        self.batch, self.column = batch_df, column

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the batch's ids, using range predicate pushdown followed by a semi join."""
        return lookup_join(
            df.filter(self._ranges), self._distinct, self.column, "left_semi"
        )

    @cached_property
    def _distinct(self) -> DataFrame:
        return checkpoint(self.batch.select(self.column).dropna().distinct())

    @cached_property
    def _ranges(self) -> str:
        """A range predicate that skips the largest gaps between ids. Falls back to a full scan for too many ids."""
        ids = np.sort(
            self._distinct.limit(_MAX_IN_LIST_IDS + 1).toArrow()[0].to_numpy()
        )
        if not 0 < len(ids) <= _MAX_IN_LIST_IDS:
            return "true" if len(ids) else "false"
        gap_indices = np.sort(
            np.argsort(-np.diff(ids.astype(float)))[: _MAX_ID_RANGES - 1]
        )
        return " OR ".join(
            f"{self.column} BETWEEN {chunk[0]}L AND {chunk[-1]}L"
            for chunk in np.split(ids, gap_indices + 1)
        )


class SortedLog:
    """A large append-only table that supports efficient lookups of a small set of ids.

    Every file is sorted by ``id_column``. Every ``compact_every`` versions the table is compacted
    into a snapshot that is range-partitioned by id, which limits how much a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        id_column: str,
        compact_every: int = 16,
    ):
        self.changes = VersionedTable(spark, f"{path}/changes", schema)
        self.snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        self.id_column = id_column
        self.compact_every = compact_every

    @classmethod
    def at_rest(cls, df: DataFrame, path: str, id_column: str) -> "SortedLog":
        """Create or open a static table. ``df`` is materialized on the first run only."""
        table = cls(df.sparkSession, path, df.schema, id_column)
        if not table.changes.versions():
            table.append(0, df)
        return table

    def append(self, version: int, df: DataFrame) -> DataFrame:
        """Write or overwrite the rows of one version, compact the table if due, and return the written rows."""
        written_df = self.changes.write(
            version, df.sortWithinPartitions(self.id_column), _SMALL_PAGE_OPTIONS
        )
        if (
            version
            and version % self.compact_every == 0
            and version not in self.snapshots.versions()
        ):
            # Sort by the other columns as well, so that the rows of a hot id can be split across tasks.
            snapshot_df = self._live(version + 1)
            self.snapshots.write(
                version,
                snapshot_df.orderBy(self.id_column, *snapshot_df.columns),
                _SMALL_PAGE_OPTIONS,
            )
        return written_df

    def read(
        self, before: int | None = None, ids: BatchIdFilter | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``, optionally filtered by ``ids``."""
        return self._live(before, ids)

    def _live(self, before: int | None, ids: BatchIdFilter | None = None) -> DataFrame:
        base_versions = self.snapshots.versions(before)[-1:]
        delta_versions = [
            version
            for version in self.changes.versions(before)
            if not base_versions or version > base_versions[0]
        ]
        df = self.snapshots.read(base_versions).union(self.changes.read(delta_versions))
        return self._merged(
            ids.narrow(df) if ids and (base_versions or delta_versions) else df,
            len(base_versions) + len(delta_versions),
        )

    def _merged(self, df: DataFrame, num_versions: int) -> DataFrame:
        """Return the current rows from a union of ``num_versions`` versions. An append-only log keeps them all."""
        return df


class KeyedTable(SortedLog):
    """A :class:`SortedLog`, sorted by the first of its ``keys``, with upserts that write only the changed rows.

    Each version holds the new rows for the keys it updates, and these supersede all earlier rows for those keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        super().__init__(
            spark,
            path,
            f"{schema_ddl}, deleted boolean, version bigint",
            keys[0],
            compact_every,
        )
        self.keys = list(keys)

    def upsert(self, version: int, df: DataFrame, deleted: str = "false") -> DataFrame:
        """Upsert ``df`` by key, writing tombstones where ``deleted`` is true, and return the non-deleted new rows."""
        written_df = self.append(
            version,
            df.selectExpr("*", f"{deleted} AS deleted", f"{version}L AS version"),
        )
        return written_df.filter("NOT deleted").drop("deleted", "version")

    def read(
        self, before: int | None = None, ids: BatchIdFilter | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``, optionally filtered by ``ids``."""
        return super().read(before, ids).drop("deleted", "version")

    def _merged(self, df: DataFrame, num_versions: int) -> DataFrame:
        if num_versions > 1:
            newest_first = Window.partitionBy(self.keys).orderBy(desc("version"))
            df = (
                df.withColumn("recency", rank().over(newest_first))
                .filter("recency = 1")
                .drop("recency")
            )
        return df.filter("NOT deleted")
