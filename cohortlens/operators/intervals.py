"""Operations on intervals with inclusive ``starts`` and ``ends``, which may be dates or integers.

By default each operator pre-aggregates to one row per key and boundary. The window function that follows
therefore sees at most one row per key and calendar day, however many rows the key has. Both steps use
``tasks`` partitions; see :func:`cohortlens.operators.skew.repartition_if_needed`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.functions.columns import alias_columns, sum_columns
from cohortlens.operators.skew import repartition_if_needed


def aggregate_by_start(
    intervals: DataFrame,
    keys: Sequence[str],
    tasks: int = 1,
    *,
    aggregate: bool = True,
    **aggregations: str,
) -> DataFrame:
    """Return one row per key and start, with its latest end, ``next_start`` and ``reach``.

    ``reach`` is the running maximum of the key's ends, ordered by start. ``aggregations`` are additional
    aggregates over rows with the same start. With ``aggregate=False`` those rows are not grouped, ``aggregations``
    are ignored, and only the last row per start is guaranteed the full ``reach`` and a later ``next_start``.
    """
    if aggregate:
        grouped = repartition_if_needed(intervals, tasks, *keys, "starts").groupBy(
            *keys, "starts"
        )
        intervals = grouped.agg(*alias_columns(ends="max(ends)", **aggregations))
    return repartition_if_needed(intervals, tasks, *keys).selectExpr(
        "*",
        f"max(ends) {_cumulative_window_sql(keys)} AS reach",
        f"lead(starts) {_ordered_window_sql(keys)} AS next_start",
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int = 1,
    tasks: int = 1,
    *,
    aggregate: bool = True,
    **aggregations: str,
) -> DataFrame:
    """Merge each key's intervals that start at most ``max_gap`` after the latest preceding end.

    The default merges overlapping and adjacent intervals. ``aggregations`` must be additive: they are computed
    per start and then summed over each merged interval. With no aggregations and no hot keys, a single sort
    is enough and ``aggregate=False`` can be used to skip pre-aggregation.
    """
    # Keep only the last row of each merged interval. Its start is the next_start of the previous retained row.
    return (
        aggregate_by_start(intervals, keys, tasks, aggregate=aggregate, **aggregations)
        .selectExpr(
            *keys,
            "starts",
            "reach",
            "next_start",
            f"min(starts) {_cumulative_window_sql(keys)} AS first_start",
            *(
                f"sum({name}) {_cumulative_window_sql(keys)} AS {name}"
                for name in aggregations
            ),
        )
        .filter(f"next_start IS NULL OR next_start > reach + {max_gap:d}")
        .selectExpr(
            *keys,
            f"coalesce(lag(next_start) {_ordered_window_sql(keys)}, first_start) AS starts",
            "reach AS ends",
            *(
                f"{name} - lag({name}, 1, 0) {_ordered_window_sql(keys)} AS {name}"
                for name in aggregations
            ),
        )
    )


def find_overlapping_starts(
    intervals: DataFrame, keys: Sequence[str], tasks: int = 1
) -> DataFrame:
    """Return the starts of intervals that overlap another with the same key, with the row count as ``copies``."""
    return (
        aggregate_by_start(intervals, keys, tasks, copies="count(*)")
        .selectExpr("*", f"lag(reach) {_ordered_window_sql(keys)} AS earlier_reach")
        .filter("copies > 1 OR earlier_reach >= starts OR next_start <= ends")
        .select(*keys, "starts", "copies")
    )


def sum_interval_weights(
    intervals: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    tasks: int = 1,
    *,
    aggregate: bool = True,
) -> DataFrame:
    """Split each key's intervals into disjoint segments and sum the weights of the intervals covering each.

    A point then matches one segment instead of every interval that contains it. Gaps are returned as
    segments with weight 0. The result is partitioned by the first key, ready for a join on it.
    If the input is already partitioned that way and has no hot keys, ``aggregate=False`` avoids the shuffle.
    """
    deltas = intervals.selectExpr("*", "explode(array(1, -1)) AS direction").selectExpr(
        *keys,
        "if(direction = 1, starts, ends + 1) AS starts",
        *(f"direction * {weight} AS {weight}" for weight in weights),
    )
    if aggregate:
        deltas = (
            repartition_if_needed(deltas, tasks, *keys, "starts")
            .groupBy(*keys, "starts")
            .agg(*sum_columns(*weights))
        )
        deltas = repartition_if_needed(deltas.repartition(keys[0]), tasks, keys[0])
    # When deltas share a boundary, only the last has the complete running sum and a non-empty segment.
    return deltas.selectExpr(
        *keys,
        "starts",
        f"lead(starts) {_ordered_window_sql(keys)} - 1 AS ends",
        *(
            f"sum({weight}) {_cumulative_window_sql(keys)} AS {weight}"
            for weight in weights
        ),
    ).filter("starts <= ends")


def split_by_year(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
    """Explode each date range into one row per ``index_year``, clipped to that year as ``first_day`` and ``last_day``."""
    return df.selectExpr(
        "*", f"explode(sequence(year({start_expr}), year({end_expr}))) AS index_year"
    ).selectExpr(
        "*",
        f"greatest({start_expr}, make_date(index_year, 1, 1)) AS first_day",
        f"least({end_expr}, make_date(index_year, 12, 31)) AS last_day",
    )


def join_on_person(
    left: DataFrame, right: DataFrame, condition: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``person_id`` with an additional condition, usually that a date falls within an interval."""
    renamed_right = right.withColumnRenamed("person_id", "other_person_id")
    return left.join(
        renamed_right, expr(f"person_id = other_person_id AND ({condition})"), how
    ).drop("other_person_id")


def _ordered_window_sql(keys: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY starts {frame})"


def _cumulative_window_sql(keys: Sequence[str]) -> str:
    return _ordered_window_sql(keys, "ROWS UNBOUNDED PRECEDING")
