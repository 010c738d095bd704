"""Views of a cohort table. All except the first two expose ``subject_id`` as ``person_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode

from cohortlens.functions.columns import alias_columns


def select_cohort(cohort: DataFrame, cohort_id: int) -> DataFrame:
    """Return the episodes of a single cohort."""
    return cohort.filter(f"cohort_definition_id = {cohort_id:d}")


def build_cohort_year_grid(cohort: DataFrame, years: Column) -> DataFrame:
    """Return every combination of cohort id and ``index_year`` from the ``years`` array.

    Joining the grid to a denominator table on year gives every cohort a row even where it has no cases.
    """
    return (
        cohort.select("cohort_definition_id")
        .distinct()
        .withColumn("index_year", explode(years))
    )


def get_episode_intervals(cohort: DataFrame) -> DataFrame:
    """Return episodes with a start date as intervals. An end that is null or before the start is set to the start."""
    return cohort.filter("cohort_start_date IS NOT NULL").selectExpr(
        "cohort_definition_id",
        "subject_id AS person_id",
        "cohort_start_date AS starts",
        "greatest(cohort_start_date, cohort_end_date) AS ends",
    )


def get_episode_dates(cohort: DataFrame) -> DataFrame:
    """Return the distinct episode start dates, as ``episode_date``, for each cohort and person."""
    return (
        get_episode_intervals(cohort)
        .selectExpr("cohort_definition_id", "person_id", "starts AS episode_date")
        .distinct()
    )


def get_episode_years(cohort: DataFrame) -> DataFrame:
    """Return each episode's cohort, person and ``index_year``. The year is null if the start date is missing."""
    return cohort.selectExpr(
        "cohort_definition_id",
        "subject_id AS person_id",
        "year(cohort_start_date) AS index_year",
    )


def get_cohort_members(cohort: DataFrame) -> DataFrame:
    """Return one row per cohort and person, with the earliest start date as ``onset`` (null if there is none)."""
    return cohort.groupBy(
        "cohort_definition_id", *alias_columns(person_id="subject_id")
    ).agg(*alias_columns(onset="min(cohort_start_date)"))


def get_onsets(cohort: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_cohort_members` with a non-null onset."""
    return get_cohort_members(cohort.filter("cohort_start_date IS NOT NULL"))


def rename_as_outcomes(members: DataFrame) -> DataFrame:
    """Rename the columns of :func:`get_cohort_members` or :func:`get_onsets` for analyses that use cohorts as outcomes."""
    return members.selectExpr(
        "person_id",
        "cohort_definition_id AS outcome_cohort_id",
        "onset AS outcome_date",
    )


def get_outcome_dates(cohort: DataFrame) -> DataFrame:
    """Return each person's earliest start date as ``outcome_date``. The input must hold a single outcome's episodes."""
    return (
        get_episode_intervals(cohort)
        .groupBy("person_id")
        .agg(*alias_columns(outcome_date="min(starts)"))
    )
