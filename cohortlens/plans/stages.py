"""Intermediate report tables, for tracing a published figure back to person-level records."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import age_decile
from cohortlens.operators import strata
from cohortlens.operators.skew import lookup_join
from cohortlens.plans.steps import first_uses
from cohortlens.sources.cdm import Cdm, SourceLike
from cohortlens.sources.storage import checkpoint
from cohortlens.study import YearRange


def year_spine(
    spark: SparkSession,
    source: SourceLike,
    *,
    year_start: int | None = None,
    year_end: int | None = None
) -> DataFrame:
    """Return the reporting years for stratified incidence: those in which an observation period starts."""
    return strata.build_year_spine(
        Cdm(spark, source).periods, YearRange(year_start, year_end)
    )


def observed_person_years(
    spark: SparkSession,
    source: SourceLike,
    *,
    year_start: int | None = None,
    year_end: int | None = None
) -> DataFrame:
    """Return the denominator members: each person and their stratum for every reporting year they are observed in."""
    cdm = Cdm(spark, source)
    person_years = strata.build_observed_person_years(
        cdm.person, cdm.periods, YearRange(year_start, year_end)
    )
    gender_names = checkpoint(strata.get_gender_names(cdm.person, cdm.concept))
    return lookup_join(person_years, gender_names, "gender_concept_id").select(
        "person_id",
        "index_year",
        "gender",
        age_decile("index_year").alias("age_decile"),
    )


def population_by_stratum(
    spark: SparkSession,
    source: SourceLike,
    *,
    year_start: int | None = None,
    year_end: int | None = None
) -> DataFrame:
    """Return the denominators: distinct observed person counts by reporting year, gender and age band."""
    cdm = Cdm(spark, source)
    return strata.count_population_by_stratum(
        cdm.person, cdm.periods, cdm.concept, YearRange(year_start, year_end)
    )


def cases_by_stratum(
    spark: SparkSession,
    source: SourceLike,
    *,
    year_start: int | None = None,
    year_end: int | None = None
) -> DataFrame:
    """Return the numerators for every cohort, including strata that the report omits for having no population."""
    cdm = Cdm(spark, source)
    return strata.count_cases_by_stratum(
        cdm.cohort, cdm.person, cdm.concept, YearRange(year_start, year_end)
    )


def first_exposure(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the first drug era per person and drug, before any washout is applied."""
    return first_uses(Cdm(spark, source))
