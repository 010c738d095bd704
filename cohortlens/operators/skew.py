"""Joins and row numbering for skewed data, where one key may hold a large share of the rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
)

from cohortlens.functions.dates import date_bucket

# A key with more rows than this is salted across several tasks.
HOT_KEY_ROW_THRESHOLD = 20_000
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1_000
_BLOCK_DAYS = 16
# Maximum number of narrow rows to broadcast (tens of megabytes).
BROADCAST_ROWS = 1_000_000
# Target number of narrow rows for one task to group or sort (tens of megabytes).
TASK_ROWS = 500_000


def compute_task_count(rows: int) -> int:
    """Return the number of tasks needed to process ``rows`` rows with at most about ``TASK_ROWS`` per task."""
    return max(math.ceil(rows / TASK_ROWS), 1)


def needs_repartition(rows: DataFrame, tasks: int) -> bool:
    """Return whether the session's default parallelism or shuffle partition count is below ``tasks``."""
    spark = rows.sparkSession
    return tasks > min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_needed(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Hash-partition rows into ``tasks`` partitions ahead of an aggregation, window or join on ``keys``.

    The task count then scales with the input while per-task memory stays bounded. Small inputs are returned unchanged.
    """
    return rows.repartition(tasks, *keys) if needs_repartition(rows, tasks) else rows


def repartition_by_keys(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that later per-key operations share one shuffle.

    Unlike :func:`repartition_if_needed`, this applies even if the session has enough parallelism.
    Only inputs that request a single task (small or bucketed ones) are returned unchanged.
    """
    return (
        repartition_if_needed(rows.repartition(*keys), tasks, *keys)
        if tasks > 1
        else rows
    )


def hot_keys(
    rows: DataFrame, key: str, row_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> dict[int, int]:
    """Return the hot values of ``key``, each mapped to its number of salts.

    Frequencies are estimated from a sample of the key column. The estimate only affects partitioning:
    a missed key is joined unsalted, with the same result. At most 1,000 keys are returned, since no key
    outside the top 1,000 can hold more than 0.1% of the table.
    """
    top_keys = (
        rows.select(key)
        .dropna()
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg(expr(f"count(*) / {_SAMPLE_FRACTION * row_threshold}D AS tasks"))
        .filter("tasks > 1")
        .orderBy(desc("tasks"))
        .take(_MAX_HOT_KEYS)
    )
    max_tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    return {value: min(math.ceil(tasks), max_tasks) for value, tasks in top_keys}


def get_salt_count(key: str, hot: dict[int, int]) -> Column:
    """Return the number of salts for a row's key, which is 1 unless the key is hot."""
    if not hot:
        return lit(1)
    hot_values = ", ".join(f"{value:d}L" for value in hot)
    map_entries = ", ".join(
        f"{value:d}L, {salt_count:d}" for value, salt_count in hot.items()
    )
    return expr(f"if({key} IN ({hot_values}), map({map_entries})[{key}], 1)")


def salt(rows: DataFrame, key: str, hot: dict[int, int]) -> Column:
    """Return each row's salt. The hash includes the partition id so that exact duplicates are also distributed."""
    return pmod(F.hash(*rows.columns, spark_partition_id()), get_salt_count(key, hot))


def split_hot_keys(
    rows: DataFrame, key: str, hot: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with regular keys (including null) and those with ``hot`` keys."""
    is_hot = get_salt_count(key, hot) > 1
    return rows.filter(~is_hot), rows.filter(is_hot)


def reduce_hot_keys(
    rows: DataFrame, key: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to hot-key rows only, so that each key fits in one task after :func:`repartition_by_keys`."""
    if not (hot := hot_keys(rows, key)):
        return rows
    regular_rows, hot_rows = split_hot_keys(rows, key, hot)
    return regular_rows.unionByName(reduce_fn(hot_rows))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    condition: str = "true",
    hot: dict[int, int] | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Join raw ``rows`` to a ``lookup`` that has few rows per key, salting the hot keys.

    Only the lookup rows of hot keys are replicated. ``how`` may be inner or any left join. Pass
    ``hot`` if the keys are already known, or are cheaper to detect in another table. For ``tasks``
    see :func:`repartition_if_needed`.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    join_condition = f"{key} = lookup_key AND ({condition})"
    lookup = lookup.withColumnRenamed(key, "lookup_key")
    row_keys, lookup_keys = [key], ["lookup_key"]
    if hot:
        rows = rows.withColumn("row_salt", salt(rows, key, hot))
        lookup = lookup.withColumn(
            "lookup_salt",
            explode(sequence(lit(0), get_salt_count("lookup_key", hot) - 1)),
        )
        join_condition += " AND row_salt = lookup_salt"
        row_keys = [key, "row_salt"]
        lookup_keys = ["lookup_key", "lookup_salt"]
    rows = repartition_if_needed(rows, tasks, *row_keys)
    lookup = repartition_if_needed(lookup, tasks, *lookup_keys)
    return rows.join(lookup, expr(join_condition), how).drop(
        "lookup_key", "row_salt", "lookup_salt"
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
    hot: dict[int, int],
    tasks: int = 1,
) -> DataFrame:
    """Join on ``person_id`` and overlapping date intervals (inclusive bounds), salting hot keys by date bucket.

    Use this when a hot key has many rows on both sides. Date buckets are assigned to salts round-robin,
    so a short interval is not replicated and is compared only with rows that share its salt. A pair is
    kept only in the salt where its overlap starts, which prevents duplicates. Inputs partitioned by
    person with :func:`repartition_if_needed` keep their ``tasks`` partitions after salting.
    """
    (left_start, left_end), (right_start, right_end) = left_bounds, right_bounds
    overlap_condition = f"{left_start} <= {right_end} AND {left_end} >= {right_start}"
    if not hot:
        return left.join(right, "person_id").filter(overlap_condition)
    salt_count = get_salt_count("person_id", hot)

    def add_date_salt(rows: DataFrame, bounds: tuple[str, str]) -> DataFrame:
        first_bucket, last_bucket = (
            date_bucket(bound, _BLOCK_DAYS) for bound in bounds
        )
        exploded = rows.withColumn(
            "day_salt",
            explode(
                sequence(
                    first_bucket, least(last_bucket, first_bucket + salt_count - 1)
                )
            ),
        )
        return repartition_if_needed(
            exploded.withColumn("day_salt", pmod("day_salt", salt_count)),
            tasks,
            "person_id",
            "day_salt",
        )

    overlap_start_salt = pmod(
        date_bucket(f"greatest({left_start}, {right_start})", _BLOCK_DAYS), salt_count
    )
    joined = add_date_salt(left, left_bounds).join(
        add_date_salt(right, right_bounds), ["person_id", "day_salt"]
    )
    return (
        joined.filter(overlap_condition)
        .filter(col("day_salt") == overlap_start_salt)
        .drop("day_salt")
    )


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    date_column: str,
    hot: dict[int, int],
    tasks: int = 1,
) -> DataFrame:
    """Join each row to its person's intervals (``starts`` to ``ends``) containing ``date_column``; see :func:`overlap_join`."""
    return overlap_join(
        points, intervals, (date_column, date_column), ("starts", "ends"), hot, tasks
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``BROADCAST_ROWS`` rows.

    This triggers a count, so the table should be cheap to read. A larger table falls back to a shuffle join.
    """
    return broadcast(lookup) if lookup.count() <= BROADCAST_ROWS else lookup


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small (see :func:`broadcast_if_small`), otherwise a :func:`salted_join`."""
    if lookup.count() <= BROADCAST_ROWS:
        return salted_join(rows, broadcast(lookup), key, how, condition, hot={})
    return salted_join(rows, lookup, key, how, condition)


def add_row_numbers(
    rows: DataFrame,
    group_keys: Sequence[str],
    slice_keys: Sequence[str],
    order_by: Sequence[Column | str],
    tasks: int = 1,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Rows are ordered by ``slice_keys`` and then by ``order_by``. Each slice is numbered independently and
    offset by the sizes of the preceding slices, so no task holds a whole group. The ``group_keys`` and
    ``slice_keys`` columns must not be null. For ``tasks`` see :func:`repartition_if_needed`.
    """
    partition_keys = [*group_keys, *slice_keys]
    group_window = Window.partitionBy(*group_keys)
    cumulative_window = group_window.orderBy(*slice_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = (
        rows.groupBy(*partition_keys)
        .count()
        .select(
            *partition_keys,
            (F.sum("count").over(cumulative_window) - col("count")).alias(
                "rows_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    slice_row_number = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return (
        repartition_if_needed(rows, tasks, *partition_keys)
        .withColumn("position", slice_row_number)
        .join(offsets, partition_keys)
        .withColumn("position", expr("rows_before + position - 1"))
        .drop("rows_before")
    )
