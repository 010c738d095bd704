"""Helpers for comparing Spark results with DuckDB query results or with each other."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.definitions import load_sql_definition
from cohortlens.sources.schemas import TABLE_SCHEMAS


class DuckDbSource:
    """A source directory whose Parquet tables are registered as DuckDB views."""

    def __init__(self, folder: str):
        self.folder = folder
        self.connection = duckdb.connect()
        for table in TABLE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                self.connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )

    def table(self, query: str, *definition_names: str) -> pa.Table:
        """Register the named SQL definitions as views, run the query and return an Arrow table."""
        for name in definition_names:
            self.connection.execute(
                f"CREATE OR REPLACE VIEW {name} AS {load_sql_definition(name)}"
            )
        return self.connection.sql(query).to_arrow_table()

    def frame(self, query: str, *definition_names: str) -> pd.DataFrame:
        return self.table(query, *definition_names).to_pandas()

    def defined(self, name: str) -> pa.Table:
        """Run one of the library's SQL definitions and return an Arrow table."""
        return self.table(load_sql_definition(name))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows sorted with floating-point columns compared last, so the order is robust to rounding errors."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual_table, expected_table = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert_rows_equal(actual_table, sorted_rows(expected_table))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the result has exactly the expected rows, which must be listed in :func:`sorted_rows` order."""
    actual_rows = sorted_rows(actual)
    for actual_row, expected_row in zip(actual_rows, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"got {len(actual_rows)} rows, expected {len(expected)}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"array<{normalize_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]
