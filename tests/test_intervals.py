"""Tests for interval operations and date packing, checked against brute-force enumeration of days."""

from collections import Counter
from datetime import date

from hypothesis import example, given, settings
from hypothesis import strategies as st

from cohortlens.operators.exposures import get_earliest_interval
from cohortlens.operators.intervals import merge_intervals, sum_interval_weights
from tests.support.compare import assert_rows_equal, sorted_rows

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
keyed_intervals = st.lists(
    st.builds(
        lambda key, start, length: (key, start, start + length),
        *map(st.integers, (0, -20, 0), (3, 40, 8)),
    ),
    min_size=15,
    max_size=40,
)


def table(spark, rows):
    values = ", ".join(map(str, rows))
    return spark.sql(f"VALUES {values} AS intervals (key, starts, ends)")


@fast_hypothesis_settings
@given(rows=keyed_intervals, gap=st.integers(1, 4))
@example(rows=[(0, 0, 9), (0, 1, 2), (0, 1, 2), (0, 10, 10), (0, 12, 12)], gap=1)
def test_merge_intervals_returns_maximal_intervals(spark, rows, gap):
    covered_days = {
        (key, day) for key, start, end in rows for day in range(start, end + gap)
    }
    expected = []
    for key, start in sorted(covered_days):
        if (key, start - 1) not in covered_days:
            end = (
                next(day for day in range(start, 100) if (key, day) not in covered_days)
                - gap
            )
            expected.append(
                (
                    key,
                    start,
                    end,
                    sum(row[0] == key and start <= row[1] <= end for row in rows),
                )
            )
    assert_rows_equal(
        merge_intervals(table(spark, rows), ["key"], gap, parts="count(*)"), expected
    )


@fast_hypothesis_settings
@given(rows=keyed_intervals)
def test_sum_interval_weights_counts_overlaps_per_day(spark, rows):
    expected_counts = Counter(
        (key, day) for key, start, end in rows for day in range(start, end + 1)
    )
    segments = sorted_rows(
        sum_interval_weights(
            table(spark, rows).selectExpr("*", "1 AS depth"), ["key"], ["depth"]
        )
    )
    daily_counts = [
        ((key, day), count)
        for key, start, end, count in segments
        for day in range(start, end + 1)
        if count
    ]
    assert daily_counts == sorted(expected_counts.items())


def test_earliest_interval_orders_extreme_and_null_dates(spark):
    min_date = date(1, 1, 1)
    max_date = date(9999, 12, 31)
    epoch = date(1970, 1, 1)
    expected = [
        (1, min_date, max_date),
        (2, epoch, min_date),
        (3, date(1969, 12, 31), None),
        (4, max_date, max_date),
        (5, None, epoch),
    ]
    later_rows = [
        (1, min_date, None),
        (2, epoch, epoch),
        (3, epoch, min_date),
        (4, None, min_date),
        (5, None, None),
    ]
    df = spark.createDataFrame(later_rows + expected, "key int, starts date, ends date")
    assert_rows_equal(get_earliest_interval(df, ["key"], "starts", "ends"), expected)
