"""Aggregations by stratum: calendar year, gender name and ten-year age band."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode

from cohortlens.functions.columns import alias_columns, sum_columns
from cohortlens.functions.dates import age_decile
from cohortlens.operators.cohorts import get_episode_years
from cohortlens.operators.observation import (
    OBSERVED_IN_YEAR,
    build_observed_year_bitmaps,
)
from cohortlens.operators.vocabulary import with_concept_name
from cohortlens.study import ALL_YEARS, YearRange

STRATUM_COLUMNS = ["index_year", "gender", "age_decile"]
COHORT_STRATUM_COLUMNS = ["cohort_definition_id", *STRATUM_COLUMNS]
IS_KNOWN_STRATUM = "gender IS NOT NULL AND age_decile IS NOT NULL"


def build_year_spine(periods: DataFrame, years: YearRange = ALL_YEARS) -> DataFrame:
    """Return the reported years as ``index_year``: those in which at least one observation period starts."""
    return (
        periods.filter(years.encloses("observation_period_start_date"))
        .selectExpr("year(observation_period_start_date) AS index_year")
        .dropna()
        .distinct()
    )


def get_reported_years(periods: DataFrame, years: YearRange = ALL_YEARS) -> Column:
    """Return :func:`build_year_spine` as a single array, which stays small at one element per calendar year."""
    return build_year_spine(periods, years).agg(collect_set("index_year")).scalar()


def explode_years(year_ranges: DataFrame, years: Column) -> DataFrame:
    """Explode each year range (``starts`` to ``ends``) into one row per ``index_year`` in ``years`` that it covers.

    Exploding the array rather than the range keeps a sentinel end year such as 9999 cheap.
    """
    return year_ranges.withColumn("index_year", explode(years)).filter(
        "index_year BETWEEN starts AND ends"
    )


def with_demographics(
    rows: DataFrame, person: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``gender_concept_id`` and ``year_of_birth``. By default, rows with no match in ``person`` are dropped."""
    return rows.join(
        person.select("person_id", "gender_concept_id", "year_of_birth"),
        "person_id",
        how,
    )


def get_gender_names(person: DataFrame, concept: DataFrame) -> DataFrame:
    """Return each distinct ``gender_concept_id`` in ``person`` that has a concept row, with its name as ``gender``."""
    return with_concept_name(
        person.select("gender_concept_id").distinct(),
        concept,
        "gender_concept_id",
        "gender",
    )


def aggregate_by_gender(
    rows: DataFrame,
    concept: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    **aggregations: str
) -> DataFrame:
    """Compute additive ``aggregations`` by ``keys`` and ``gender`` name, merging ids that share a name.

    Names are looked up after aggregating by id. Two ids cover nearly all rows, so joining patient
    rows to a vocabulary too large to broadcast would be skewed onto two tasks.
    """
    totals_by_id = rows.groupBy(*keys, "gender_concept_id").agg(
        *alias_columns(**aggregations)
    )
    return (
        with_concept_name(totals_by_id, concept, "gender_concept_id", "gender", how)
        .groupBy(*keys, "gender")
        .agg(*sum_columns(*aggregations))
    )


def aggregate_by_stratum(
    rows: DataFrame, concept: DataFrame, keys: Sequence[str] = (), **aggregations: str
) -> DataFrame:
    """Compute additive ``aggregations`` by ``keys`` and stratum. ``rows`` must have demographics and ``index_year``."""
    with_age_decile = rows.withColumn("age_decile", age_decile("index_year"))
    totals_by_stratum = aggregate_by_gender(
        with_age_decile, concept, [*keys, "index_year", "age_decile"], **aggregations
    )
    return totals_by_stratum.select(*keys, *STRATUM_COLUMNS, *aggregations)


def build_observed_person_years(
    person: DataFrame, periods: DataFrame, years: YearRange = ALL_YEARS
) -> DataFrame:
    """Return one row, with demographics, per person and reported year that overlaps one of their periods."""
    reported_years = get_reported_years(periods, years)
    overlapping_periods = periods.filter(
        years.meets("observation_period_start_date", "observation_period_end_date")
    )
    return (
        with_demographics(
            build_observed_year_bitmaps(overlapping_periods, reported_years), person
        )
        .withColumn("index_year", explode(reported_years))
        .filter(OBSERVED_IN_YEAR)
    )


def count_population_by_stratum(
    person: DataFrame,
    periods: DataFrame,
    concept: DataFrame,
    years: YearRange = ALL_YEARS,
) -> DataFrame:
    """Count the distinct people observed on any day of each reported year, per stratum, as ``total_count``."""
    return aggregate_by_stratum(
        build_observed_person_years(person, periods, years),
        concept,
        total_count="count(*)",
    )


def count_cases_by_stratum(
    cohort: DataFrame,
    person: DataFrame,
    concept: DataFrame,
    years: YearRange = ALL_YEARS,
) -> DataFrame:
    """Count the distinct people who start an episode in each year, per cohort and stratum, as ``person_count``.

    Recurrent episodes and episodes outside observation periods are included.
    """
    episodes_in_range = cohort.filter("cohort_start_date IS NOT NULL").filter(
        years.encloses("cohort_start_date")
    )
    return count_cases(get_episode_years(episodes_in_range).distinct(), person, concept)


def count_cases(
    case_years: DataFrame,
    person: DataFrame,
    concept: DataFrame,
    key: str = "cohort_definition_id",
) -> DataFrame:
    """Compute ``person_count`` per ``key`` and stratum. ``case_years`` must be deduplicated by key, person and year."""
    return aggregate_by_stratum(
        with_demographics(case_years, person), concept, [key], person_count="count(*)"
    )
