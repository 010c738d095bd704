"""DataFrame and column helpers shared by several operators. All use only built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortlens.operators.skew import add_row_numbers

_SLICE_ROWS = 100_000
_MIN_SLICE_BITS = 6


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a higher-order array function."""
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, which is empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce the window of ``width`` elements starting at each array index, in O(log width) passes by doubling.

    ``combine`` receives the results of two windows that may overlap. Near the end of the array the second is null.
    """

    def extend_windows(windows: Column, step: int) -> Column:
        return bind_once(
            windows,
            lambda arr: zip_with(
                arr, F.slice(arr, step + 1, size(arr)), lambda a, b: combine(a, b)
            ),
        )

    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = extend_windows(values, step)
        current_width = current_width + step
    return values


def count_less_than(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ascending ``sorted_values`` that are less than ``value``, using binary search. Null yields 0."""
    if not sorted_values:
        return lit(0)
    constants = expr(
        f"array({', '.join(f'{constant:d}L' for constant in sorted_values)})"
    )
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(constants, acc + step - 1) < value, acc + step).otherwise(acc)

    return aggregate(steps, lit(0), advance)


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the existing columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Reverse :func:`nest_columns`. ``added_cols`` follow the original columns and replace any of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def rank_by_hash(
    df: DataFrame, group_col: str, id_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, ordered by a hash of ``id_cols``.

    Each group is numbered in hash-range buckets, so arbitrarily skewed groups are safe.
    ``row_count`` determines the number of buckets but does not affect the result.
    """
    bucket_bits = max(_MIN_SLICE_BITS, (row_count // _SLICE_ROWS).bit_length())
    row_hash = xxhash64(*id_cols)
    hashed_df = df.withColumns(
        {"lot": row_hash, "lot_range": shiftright(row_hash, 64 - bucket_bits)}
    )
    return add_row_numbers(
        hashed_df, [group_col], ["lot_range"], ["lot", *id_cols]
    ).drop("lot", "lot_range", "group_size")


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before a stage whose cost far exceeds its input size, which AQE cannot anticipate."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)
