"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

Expression = Column | str


def column(expression: Expression) -> Column:
    """Coerce a Column, column name or Spark SQL expression to a Column."""
    return expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select`` and ``agg``."""
    return [
        expr(f"{value} AS {name}") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return alias_columns(**{name: f"sum({name})" for name in names})
