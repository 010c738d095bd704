"""Apply a change data capture (CDC) feed to observation periods and compute its effect on population counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, desc, row_number, when, year

from cohortlens.functions.columns import alias_columns, sum_columns
from cohortlens.functions.dates import completed_years_between
from cohortlens.operators import strata
from cohortlens.operators.intervals import sum_interval_weights
from cohortlens.operators.observation import to_year_ranges
from cohortlens.operators.skew import hot_keys, salted_join
from cohortlens.sources.schemas import TABLE_SCHEMAS
from cohortlens.sources.storage import checkpoint

PERIOD_ID = "observation_period_id"
_PERIOD_COLUMNS = list(TABLE_SCHEMAS["observation_period"])
_IS_VALID_CHANGE_TYPE = "coalesce(change_type IN ('I', 'U', 'D'), false)"


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with a null or unrecognized ``change_type``."""
    return changes.filter(f"NOT {_IS_VALID_CHANGE_TYPE}")


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each period. The highest ``change_id`` breaks ties; arrival order is ignored."""
    latest_first = Window.partitionBy(PERIOD_ID).orderBy(
        desc("changed_at"), desc("change_id")
    )
    return (
        changes.filter(_IS_VALID_CHANGE_TYPE)
        .withColumn("age", row_number().over(latest_first))
        .filter("age = 1")
        .drop("age")
    )


def apply_changes(periods: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge the output of :func:`winning_changes` into the periods. Inserts and updates are both full-row upserts."""
    unchanged = periods.select(_PERIOD_COLUMNS).join(
        winners.select(PERIOD_ID), PERIOD_ID, "left_anti"
    )
    return unchanged.unionByName(_get_upserted_periods(winners))


def aggregate_person_time_by_years(periods: DataFrame) -> DataFrame:
    """Count periods and sum their completed years by start and end year.

    The overall rate for any year range is computed by summing these rows.
    """
    date_columns = ["observation_period_start_date", "observation_period_end_date"]
    return (
        periods.dropna(subset=date_columns)
        .groupBy(
            *alias_columns(
                start_year=year(date_columns[0]), end_year=year(date_columns[1])
            )
        )
        .agg(
            *alias_columns(
                periods="count(*)",
                person_years=F.sum(completed_years_between(*date_columns)),
            )
        )
    )


def compute_population_changes(
    population: DataFrame,
    periods: DataFrame,
    winners: DataFrame,
    person: DataFrame,
    concept: DataFrame,
) -> DataFrame:
    """Return each stratum's population before and after the changes, and the number of people added and removed.

    ``population`` holds the counts before the changes. The update is incremental and recounts only affected
    people: those on the old or new version of a changed period, and anyone observed in a newly reported year.
    """
    reported_years = checkpoint(
        periods.sparkSession.range(1).select(
            strata.get_reported_years(periods).alias("years_before"),
            strata.get_reported_years(apply_changes(periods, winners)).alias(
                "years_after"
            ),
        )
    )
    years_after = reported_years.select("years_after").scalar()
    new_years = reported_years.selectExpr(
        "array_except(years_after, years_before)"
    ).scalar()

    changed_ids = winners.selectExpr(PERIOD_ID, "true AS changed")
    existing_periods = periods.join(changed_ids, PERIOD_ID, "left").selectExpr(
        *_PERIOD_COLUMNS, "1 AS held_before", "if(changed, 0, 1) AS held_after"
    )
    all_ranges = to_year_ranges(
        existing_periods.union(_get_upserted_periods(winners).selectExpr("*", "0", "1"))
    )
    affected_people = (
        all_ranges.filter("held_before <> held_after")
        .select("person_id")
        .union(
            strata.explode_years(to_year_ranges(periods), new_years).select("person_id")
        )
        .distinct()
    )
    affected_ranges = salted_join(
        all_ranges, affected_people, "person_id", hot=hot_keys(periods, "person_id")
    )
    segments = sum_interval_weights(
        affected_ranges, ["person_id"], ["held_before", "held_after"]
    )
    person_years = strata.explode_years(
        strata.with_demographics(segments, person), years_after
    ).withColumn(
        "counted_before",
        (col("held_before") > 0) & ~array_contains(new_years, col("index_year")),
    )
    deltas = strata.aggregate_by_stratum(
        person_years,
        concept,
        people_added="count_if(held_after > 0 AND NOT counted_before)",
        people_removed="count_if(held_after = 0 AND counted_before)",
    )
    count_columns = ["total_before", "people_added", "people_removed"]
    is_still_reported = array_contains(years_after, col("index_year"))
    return (
        population.withColumnRenamed("total_count", "total_before")
        .unionByName(deltas, allowMissingColumns=True)
        .fillna(0, count_columns)
        .groupBy(strata.STRATUM_COLUMNS)
        .agg(*sum_columns(*count_columns))
        .filter("total_before > 0 OR people_added > 0")
        .withColumn(
            "people_removed",
            when(is_still_reported, col("people_removed")).otherwise(
                col("total_before")
            ),
        )
        .selectExpr(
            *strata.STRATUM_COLUMNS,
            "total_before",
            "total_before + people_added - people_removed AS total_after",
            "people_added",
            "people_removed",
        )
    )


def _get_upserted_periods(winners: DataFrame) -> DataFrame:
    return winners.filter("change_type <> 'D'").select(_PERIOD_COLUMNS)
