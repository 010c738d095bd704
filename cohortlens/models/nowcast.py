"""Nowcasts of recent monthly episode counts, adjusting for late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.dates import month_index, month_start, utc_date

# A month's own count gets the same weight as the cohort's baseline when this many episodes are expected to have arrived.
_FULL_CREDIBILITY_EPISODES = 25


def build_delay_triangle(cohort: DataFrame) -> DataFrame:
    """Count distinct ``episodes`` by cohort, start ``month`` and the ``load_month`` in which they were first loaded."""
    return (
        cohort.filter("cohort_start_date IS NOT NULL")
        .groupBy("cohort_definition_id", "subject_id", "cohort_start_date")
        .agg(utc_date("min(loaded_at)").alias("loaded"))
        .withColumns(
            {
                "month": month_index("cohort_start_date"),
                "load_month": month_index("loaded"),
            }
        )
        .groupBy("cohort_definition_id", "month", "load_month")
        .agg(*alias_columns(episodes="count(*)"))
    )


def estimate_completeness(
    triangle: DataFrame, last_month: int, horizon: int
) -> list[float]:
    """Estimate the fraction of a month's episodes loaded 0 to ``horizon`` months later, by the chain-ladder method.

    The estimate pools all cohorts and uses only data loaded by ``last_month``. Each delay is estimated
    from the months old enough for it to be observed. Delays beyond the horizon are not modelled.
    """
    rates_by_delay = (
        triangle.filter(f"load_month <= {last_month}")
        .selectExpr(
            "episodes",
            "greatest(load_month - month, 0) AS delay",
            f"{last_month} - month AS age",
        )
        .filter(f"delay <= least(age, {horizon:d})")
        .selectExpr("*", f"explode(sequence(delay, least(age, {horizon:d}))) AS step")
        .groupBy("step")
        .agg(
            *alias_columns(
                arriving="sum(if(delay = step, episodes, 0)) / (sum(episodes) + 1)"
            )
        )
    )
    arrival_rates = dict(rates_by_delay.collect())
    completeness = [1.0]
    for delay in range(horizon, 0, -1):
        completeness.append(completeness[-1] * (1 - arrival_rates.get(delay, 0)))
    return completeness[::-1]


def nowcast_year(
    triangle: DataFrame, cohort: DataFrame, year: int, horizon: int
) -> DataFrame:
    """Return the episodes ``known`` at year end, the ``eventual`` total and its ``nowcast``, per cohort and month.

    Unreported episodes are estimated from the month's own count when that is large, and from the
    cohort's baseline over the year when it is small.
    """
    first_month = 12 * year
    last_month = 12 * year + 11
    completeness = lit(
        (estimate_completeness(triangle, last_month, horizon) + [1.0] * 12)[:12]
    )
    counts = triangle.groupBy("cohort_definition_id", "month").agg(
        *alias_columns(
            known=f"sum(if(load_month <= {last_month}, episodes, 0))",
            eventual="sum(episodes)",
        )
    )
    cohort_window = Window.partitionBy("cohort_definition_id")
    unreported_expr = f"(1 - share) * level * ({_FULL_CREDIBILITY_EPISODES} + known) / ({_FULL_CREDIBILITY_EPISODES} + share * level)"
    return (
        cohort.select("cohort_definition_id")
        .distinct()
        .selectExpr("*", f"explode(sequence({first_month}, {last_month})) AS month")
        .join(counts, ["cohort_definition_id", "month"], "left")
        .fillna(0, ["known", "eventual"])
        .withColumn("share", completeness[last_month - col("month")])
        .withColumn(
            "level",
            F.sum("known").over(cohort_window) / F.sum("share").over(cohort_window),
        )
        .select(
            "cohort_definition_id",
            month_start("month").alias("month_start"),
            "known",
            "eventual",
            *alias_columns(nowcast=f"known + {unreported_expr}"),
        )
    )
