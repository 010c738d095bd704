"""Proportions and rates. Each function has its own handling of a zero denominator."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cohortlens.functions.dates import DAYS_PER_YEAR

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96


def proportion(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if either is null or the denominator is 0."""
    return expr(f"try_divide({numerator}, {denominator})")


def rate_per_100k(cases: str, person_years: str) -> Column:
    """Return cases per 100,000 person-years, or null if there is no person-time."""
    return expr(f"try_divide(100000D * {cases}, {person_years})")


def proportion_per_1000(cases: str, at_risk: str) -> Column:
    """Return cases per 1,000 people. The denominator falls back to 1 if nobody is at risk."""
    return expr(f"1000D * {cases} / if({at_risk} > 0, {at_risk}, 1)")


def rate_per_1000(cases: str, person_years: str) -> Column:
    """Return cases per 1,000 person-years. The denominator falls back to 0.001 unless person-time is positive."""
    return expr(f"1000D * {cases} / if({person_years} > 0, {person_years}, 0.001D)")


def rate_per_100k_from_days(cases: str, person_days: str) -> Column:
    """Return cases per 100,000 person-years given person-days, or null if there is no person-time."""
    return expr(f"try_divide({100_000 * DAYS_PER_YEAR}D * {cases}, {person_days})")


def rate_per_1000_from_days(cases: str, person_days: str) -> Column:
    """Return cases per 1,000 person-years given person-days, or 0 if there is no person-time."""
    return expr(
        f"coalesce(try_divide({1000 * DAYS_PER_YEAR}D * {cases}, {person_days}), 0D)"
    )


def wilson_interval(cases: str, total: str) -> tuple[Column, Column]:
    """Return the lower and upper bounds of a proportion's 95% Wilson score interval, without continuity correction."""
    z_squared = Z_95**2
    centre = f"({cases} + {z_squared / 2}D)"
    margin = f"{Z_95}D * sqrt({cases} * (1 - {cases} / {total}) + {z_squared / 4}D)"
    denominator = f"({total} + {z_squared}D)"
    return (
        expr(f"if({cases} = 0, 0D, ({centre} - {margin}) / {denominator})"),
        expr(f"if({cases} = {total}, 1D, ({centre} + {margin}) / {denominator})"),
    )
