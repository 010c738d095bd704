"""Partitioned JDBC reads from a relational database over parallel connections."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

# The integer column used to partition each table across connections.
_ID_COLUMNS = {
    "person": "person_id",
    "observation_period": "observation_period_id",
    "drug_era": "drug_era_id",
    "cohort": "subject_id",
    "cohort_upload": "line_id",
    "observation_period_change": "change_id",
    "concept": "concept_id",
    "concept_relationship": "concept_id_1",
}
# Cohort episodes have no unique id, so a person with many episodes is split further by start date.
_DATE_COLUMNS = {"cohort": "cohort_start_date"}
# Histogram bins per partition, and the fraction of a partition's rows above which a bin is subdivided.
_BINS_PER_PARTITION = 64
_MAX_BIN_FRACTION = 0.25

_QUALIFIED_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)
# COUNT(*) is a 32-bit integer in some databases.
_ROW_COUNT_SQL = "SUM(CAST(1 AS DECIMAL(19)))"


@dataclass(frozen=True)
class JdbcConnection:
    """Database connection settings. ``properties`` are Spark JDBC options such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32
    rows_per_connection: int = 100_000

    def options(self) -> dict[str, str]:
        """Return options for Spark's JDBC reader. Without a fetch size, some drivers buffer the whole result set."""
        return {"fetchsize": "10000", **self.properties}


class JdbcTable(NamedTuple):
    """A table's DataFrame and the row count reported by the database before the read."""

    rows: DataFrame
    size: int


@dataclass(frozen=True)
class JdbcSchema:
    """A table location that refers to a schema in a relational database."""

    connection: JdbcConnection
    name: str

    def read(self, spark: SparkSession, table: str, physical_name: str) -> JdbcTable:
        """Read a declared table in partitions that cover every row exactly once.

        Partitions are id ranges, so the database can use an index. Their boundaries come from a histogram computed
        in the database, so sparse or outlier ids do not cause skew. Histogram queries use one connection at a time.
        """
        url = self.connection.url
        options = self.connection.options()
        qualified_name = self._qualified(physical_name)
        column = _ID_COLUMNS.get(table, "0")

        def run_query(query: str) -> list[Row]:
            return (
                spark.read.format("jdbc")
                .load(url=url, query=query, **options)
                .collect()
            )

        (bounds,) = run_query(
            f"SELECT {_build_bounds_sql(column)} FROM {qualified_name}"
        )
        min_id, max_id, row_count = (int(value or 0) for value in bounds)
        num_partitions = min(
            math.ceil(row_count / self.connection.rows_per_connection),
            self.connection.max_connections,
        )
        predicates = None
        if num_partitions > 1:
            partitioner = _HistogramPartitioner(
                run_query,
                qualified_name,
                column,
                _DATE_COLUMNS.get(table),
                num_partitions,
                row_count,
            )
            predicates = partitioner.conditions(min_id, max_id)
        return JdbcTable(
            spark.read.jdbc(
                url, qualified_name, predicates=predicates, properties=options
            ),
            row_count,
        )

    def _qualified(self, table: str) -> str:
        name = f"{self.name}.{table}"
        if not _QUALIFIED_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"not a plain table name: {name!r}")
        return name


class _HistogramBin(NamedTuple):
    """A bin's row count, with predicates for all rows before the bin and all rows from its start onward."""

    before: str
    onward: str
    rows: int


@dataclass(frozen=True)
class _HistogramPartitioner:
    """Splits a table of ``size`` rows into at most ``parts`` range partitions using counts from the database."""

    ask: Callable[[str], list[Row]]
    table: str
    column: str
    day: str | None
    parts: int
    size: int

    def conditions(self, min_id: int, max_id: int) -> list[str] | None:
        """Return one predicate per partition. The outer ranges are unbounded, and the first includes null ids."""
        boundaries, rows_seen, partition = [], 0, 0
        for histogram_bin in self._cells(min_id, max_id, self.size):
            if (
                bin_partition := min(
                    rows_seen * self.parts // self.size, self.parts - 1
                )
            ) > partition:
                boundaries.append(histogram_bin)
                partition = bin_partition
            rows_seen += histogram_bin.rows
        if not boundaries:
            return None
        inner_predicates = [
            f"{lower.onward} AND {upper.before}"
            for lower, upper in pairwise(boundaries)
        ]
        return [
            f"{boundaries[0].before} OR {self.column} IS NULL",
            *inner_predicates,
            boundaries[-1].onward,
        ]

    def _cells(
        self, min_id: int, max_id: int, row_count: int
    ) -> Iterator[_HistogramBin]:
        column = self.column
        if row_count <= _MAX_BIN_FRACTION * self.size / self.parts or (
            min_id == max_id and not self.day
        ):
            yield _HistogramBin(
                f"{column} < {min_id}", f"{column} >= {min_id}", row_count
            )
        elif min_id == max_id:
            yield from self._days(min_id)
        else:
            # Offset from the midpoint so that the subtraction cannot overflow a 64-bit integer.
            midpoint = (min_id + max_id + 1) // 2
            bin_width = (max_id - min_id) // (_BINS_PER_PARTITION * self.parts) + 1
            bin_expr = f"{{fn FLOOR(({column} - ({midpoint})) / {bin_width})}}"
            subquery = f"SELECT {column}, {bin_expr} AS cell FROM {self.table} WHERE {column} BETWEEN {min_id} AND {max_id}"
            for bounds in sorted(
                self.ask(
                    f"SELECT {_build_bounds_sql(column)} FROM ({subquery}) cells GROUP BY cell"
                )
            ):
                yield from self._cells(*map(int, bounds))

    def _days(self, id_value: int) -> Iterator[_HistogramBin]:
        """Yield one bin per date for a single id, starting with the bin for null dates."""
        column, date_column = self.column, self.day
        query = f"SELECT {date_column}, {_ROW_COUNT_SQL} AS total FROM {self.table} WHERE {column} = {id_value} GROUP BY {date_column}"
        counts_by_date = dict(self.ask(query))
        yield _HistogramBin(
            f"{column} < {id_value}",
            f"{column} >= {id_value}",
            int(counts_by_date.pop(None, 0)),
        )
        for start_date, row_count in sorted(counts_by_date.items()):
            # Use JDBC escape syntax, which each driver translates into its own SQL dialect.
            date_literal = f"{{d '{start_date.isoformat()[:10]}'}}"
            before = f"{column} <= {id_value} AND ({column} < {id_value} OR {date_column} < {date_literal} OR {date_column} IS NULL)"
            yield _HistogramBin(
                before,
                f"{column} >= {id_value} AND ({column} > {id_value} OR {date_column} >= {date_literal})",
                int(row_count),
            )


def _build_bounds_sql(column: str) -> str:
    return (
        f"MIN({column}) AS lowest, MAX({column}) AS highest, {_ROW_COUNT_SQL} AS total"
    )
