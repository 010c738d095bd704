"""Date arithmetic. Intervals are inclusive at both ends."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr

from cohortlens.functions.columns import Expression, column

DAYS_PER_YEAR = 365.25
_SECONDS_PER_DAY = 86_400
_INT32_OFFSET = 2**31
_LOW_32_BITS_MASK = 2**32 - 1


def age_decile(year: str, year_of_birth: str = "year_of_birth") -> Column:
    """Return the ten-year calendar age band, e.g. 3 for ages 30 to 39. Division truncates toward zero."""
    return expr(f"(bigint({year}) - {year_of_birth}) div 10")


def days_to_years(days: Expression) -> Column:
    """Convert days to fractional years, using 365.25 days per year."""
    return column(days) / DAYS_PER_YEAR


def completed_years_between(start: str, end: str) -> Column:
    """Return the completed years between two dates: 0 for 365 days, 4 for 1461, and negative for reversed dates."""
    return days_to_years(datediff(end, start)).cast("long")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
    )


def month_index(date_col: str) -> Column:
    """Return the number of months since the start of year 0, so that consecutive months differ by one."""
    return expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_start(index_col: str) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return expr(f"make_date(int({index_col} div 12), {index_col} % 12 + 1, 1)")


def date_bucket(date_col: str, bucket_days: int) -> Column:
    """Return the bucket index of a date, using fixed-width buckets of ``bucket_days`` days."""
    return expr(f"floor(unix_date({date_col}) / {bucket_days:d})")


def earliest_interval_end(start: str, end: str) -> Column:
    """Aggregate to the end date of the earliest-starting interval. Ties go to the earliest end; nulls sort last.

    Both dates are packed into one bigint so that ``min`` runs as a hash aggregate with map-side
    combining. ``min`` over a struct, like a ranking window, would sort every row.
    """
    high_bits = f"shiftleft(coalesce(unix_date({start}), {_INT32_OFFSET - 1}L), 32)"
    packed = f"{high_bits} + coalesce(unix_date({end}) + {_INT32_OFFSET}, {_LOW_32_BITS_MASK})"
    return expr(
        f"date_from_unix_date(int(nullif(min({packed}) & {_LOW_32_BITS_MASK}, {_LOW_32_BITS_MASK}) - {_INT32_OFFSET}))"
    )
