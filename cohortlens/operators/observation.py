"""Derive observation spans, observed years and washout eligibility from observation periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_max, array_min, greatest, lag, least

from cohortlens.functions.columns import alias_columns
from cohortlens.operators.intervals import (
    aggregate_by_start,
    join_on_person,
    merge_intervals,
    sum_interval_weights,
)
from cohortlens.operators.skew import hot_keys, overlap_join
from cohortlens.study import STUDY_WINDOW, StudyWindow

SPAN_DATE_COLUMNS = ("span_start", "span_end")
# True if a row from build_observed_year_bitmaps has the bit for index_year set.
OBSERVED_IN_YEAR = (
    "shiftright(index_year, 6) = year_block AND bit_get(year_bits, index_year & 63) = 1"
)
# Each period joins to all of the person's drugs or outcomes, so the hot key threshold is lower than usual.
_HOT_PERIOD_ROW_THRESHOLD = 1_000


def filter_valid_periods(periods: DataFrame) -> DataFrame:
    """Return periods that cover at least one day, as ``person_id``, ``starts`` and ``ends``."""
    return periods.selectExpr(
        "person_id",
        "observation_period_start_date AS starts",
        "observation_period_end_date AS ends",
    ).filter("person_id IS NOT NULL AND starts <= ends")


def people_with_many_periods(periods: DataFrame) -> dict[int, int]:
    """Return the person IDs to salt in joins on period rows. See :func:`cohortlens.operators.skew.hot_keys`."""
    return hot_keys(periods, "person_id", _HOT_PERIOD_ROW_THRESHOLD)


def build_observation_spans(
    periods: DataFrame, window: StudyWindow = STUDY_WINDOW, tasks: int = 1
) -> DataFrame:
    """Merge each person's periods into continuous observation spans, clipped to the study window.

    Spans are never overlapping or adjacent, so a day falls in at most one of a person's spans.
    """
    window_start = f"DATE'{window.start}'"
    window_end = f"DATE'{window.end}'"
    clipped = (
        filter_valid_periods(periods)
        .filter(f"starts <= {window_end} AND ends >= {window_start}")
        .selectExpr(
            "person_id",
            f"greatest(starts, {window_start}) AS starts",
            f"least(ends, {window_end}) AS ends",
        )
    )
    return merge_intervals(
        clipped, ["person_id"], tasks=tasks, period_rows="count(*)"
    ).selectExpr(
        "person_id",
        "starts AS span_start",
        "ends AS span_end",
        "datediff(ends, starts) + 1 AS span_days",
        "period_rows",
    )


def with_previous_end(spans: DataFrame) -> DataFrame:
    """Add the end of the person's previous span, to avoid double counting when two spans share a year or month."""
    person_window = Window.partitionBy("person_id").orderBy("span_start")
    return spans.withColumn("previous_end", lag("span_end").over(person_window))


def filter_observed(
    rows: DataFrame, spans: DataFrame, first_day: str, last_day: str | None = None
) -> DataFrame:
    """Keep rows whose person is observed on ``first_day``, or continuously from then through ``last_day`` if given."""
    within_span = f"span_start <= {first_day} AND {last_day or first_day} <= span_end"
    return join_on_person(rows, spans, within_span).select(rows.columns)


def join_to_spans(
    episodes: DataFrame, spans: DataFrame, hot: dict[int, int]
) -> DataFrame:
    """Join each episode to the span containing its ``episode_date``, bucketing ``hot`` keys by date to reduce skew."""
    return overlap_join(
        episodes, spans, ("episode_date", "episode_date"), SPAN_DATE_COLUMNS, hot
    )


def to_year_ranges(periods: DataFrame) -> DataFrame:
    """Add each period's first and last calendar year as ``starts`` and ``ends``, dropping invalid ranges.

    Only years are compared, so a period with reversed dates within a single year still counts for that year.
    """
    return periods.selectExpr(
        "*",
        "year(observation_period_start_date) AS starts",
        "year(observation_period_end_date) AS ends",
    ).filter("starts <= ends")


def build_observed_year_bitmaps(periods: DataFrame, years: Column) -> DataFrame:
    """Encode each person's observed calendar years as one ``year_bits`` bitmap per 64-year ``year_block``.

    Periods are clipped to the range of the ``years`` array, so almost every person has a single row, even with
    many periods or far-future placeholder end dates. Use ``OBSERVED_IN_YEAR`` to test for a year.
    """
    start_mask = "shiftleft(-1L, greatest(starts - 64 * year_block, 0))"
    end_mask = "shiftrightunsigned(-1L, greatest(64 * year_block + 63 - ends, 0))"
    return (
        to_year_ranges(periods)
        .withColumns(
            {
                "starts": greatest("starts", array_min(years)),
                "ends": least("ends", array_max(years)),
            }
        )
        .filter("starts <= ends")
        .selectExpr(
            "*",
            "explode(sequence(shiftright(starts, 6), shiftright(ends, 6))) AS year_block",
        )
        .groupBy("person_id", "year_block")
        .agg(*alias_columns(year_bits=f"bit_or({start_mask} & {end_mask})"))
    )


def build_eligible_intervals(periods: DataFrame, washouts: Sequence[int]) -> DataFrame:
    """Build the disjoint date intervals in which new use can begin, per person and washout.

    A day is eligible if a single period contains it and started at least ``washout_days`` earlier; periods are
    not merged. ``observation_end`` is the latest end among such periods.
    """
    washouts_sql = ", ".join(
        f"{_validate_washout_days(days):d}" for days in sorted(set(washouts))
    )
    return (
        aggregate_by_start(filter_valid_periods(periods), ["person_id"])
        .selectExpr(
            "*",
            "reach AS observation_end",
            f"explode(array({washouts_sql})) AS washout_days",
        )
        .selectExpr(
            "person_id",
            "washout_days",
            "starts + washout_days AS starts",
            "least(next_start + washout_days - 1, observation_end) AS ends",
            "observation_end",
        )
        .filter("starts <= ends")
    )


def compute_period_coverage(
    intervals: DataFrame,
    washout_days: int,
    keys: Sequence[str] = ("person_id",),
    tasks: int = 1,
    *,
    aggregate: bool = True,
    **weights: str,
) -> DataFrame:
    """Split valid periods into disjoint segments and count the period rows covering each.

    ``holding`` counts the rows that contain each day, and ``washed_out`` counts those that also started at least
    ``washout_days`` earlier. Each expression in ``weights`` is summed over the rows that contain the day.
    For ``aggregate``, see :func:`cohortlens.operators.intervals.sum_interval_weights`.
    """
    weighted_intervals = (
        intervals.selectExpr("*", "explode(array(0, 1)) AS washed_out")
        .selectExpr(
            *keys,
            f"starts + washed_out * {_validate_washout_days(washout_days):d} AS starts",
            "ends",
            "washed_out",
            "1 - washed_out AS holding",
            *(
                f"if(washed_out = 0, {weight}, 0) AS {name}"
                for name, weight in weights.items()
            ),
        )
        .filter("starts <= ends")
    )
    segments = sum_interval_weights(
        weighted_intervals,
        keys,
        ["holding", "washed_out", *weights],
        tasks,
        aggregate=aggregate,
    )
    return segments.filter("holding > 0")


def _validate_washout_days(washout_days: int) -> int:
    if washout_days < 0:
        raise ValueError(f"the washout cannot be negative: {washout_days}")
    return washout_days
