"""Study settings shared across analyses."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

DEFAULT_COHORT_ID = 1
DEFAULT_SEED = 0
# Days of prior observation required for a first exposure to count as new use.
WASHOUT_DAYS = 365
# Maximum gap, from one end date to the next start date, within a continuous exposure or illness.
PERSISTENCE_DAYS = 30


@dataclass(frozen=True)
class YearRange:
    """Inclusive range of calendar years from ``first`` to ``last``. ``None`` leaves that side unbounded."""

    first: int | None = None
    last: int | None = None

    def __post_init__(self) -> None:
        if self.first is not None and self.last is not None and self.first > self.last:
            raise ValueError(f"first year {self.first} is after last year {self.last}")

    def __str__(self) -> str:
        return f"{self.first or ''}:{self.last or ''}"

    def encloses(self, start_col: str, end_col: str | None = None) -> Column:
        """Return a predicate for whether a date, or a date interval, falls within the range.

        Compares dates rather than extracted years so that the predicate is pushed down to the file scan.
        """
        predicate = lit(True)
        if self.first is not None:
            predicate &= col(start_col) >= date(self.first, 1, 1)
        if self.last is not None:
            predicate &= col(end_col or start_col) <= date(self.last, 12, 31)
        return predicate

    def meets(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for whether a date interval overlaps the range, boundaries included."""
        return self.encloses(end_col, start_col)


@dataclass(frozen=True)
class StudyWindow:
    """Inclusive date range covered by the data, used to clip placeholder dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"study start {self.start} is after study end {self.end}")

    def __str__(self) -> str:
        return f"{self.start}:{self.end}"

    def years(self) -> Column:
        """Return an array column of the calendar years that overlap the window."""
        return expr(f"sequence({self.start.year}, {self.end.year})")


ALL_YEARS = YearRange()
STUDY_WINDOW = StudyWindow(date(2008, 1, 1), date(2023, 12, 31))
