"""Incidence and prevalence of cohorts in the observed population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import first_ever, incidence, occurrence, strata, summaries
from cohortlens.operators.cohorts import select_cohort
from cohortlens.operators.observation import (
    build_observation_spans,
    people_with_many_periods,
)
from cohortlens.plans.steps import compute_population_rates
from cohortlens.sources.cdm import Cdm, SourceLike, get_table_path
from cohortlens.sources.csv import write_csv_per_cohort
from cohortlens.sources.storage import (
    checkpoint,
    resolve_output_folder,
    replace_partition,
    repartition_across_cores,
    write_partitioned,
)
from cohortlens.study import DEFAULT_COHORT_ID, STUDY_WINDOW, StudyWindow, YearRange

# Four consecutive four-year ranges, plus two open-ended ranges that split the data at 2016.
YEAR_RANGES = (
    YearRange(2008, 2011),
    YearRange(2012, 2015),
    YearRange(2016, 2019),
    YearRange(2020, 2023),
    YearRange(None, 2015),
    YearRange(2016, None),
)


def stratified_incidence_year_range(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    year_start: int | None = 2012,
    year_end: int | None = 2019,
) -> DataFrame:
    """Compute one cohort's stratified incidence for a year range.

    The bounds filter years, not observation periods: a period that crosses a bound still counts for the years in range.
    """
    cdm = Cdm(spark, source)
    return incidence.compute_stratified_incidence(
        select_cohort(cdm.cohort, cohort_id),
        cdm.person,
        cdm.periods,
        cdm.concept,
        YearRange(year_start, year_end),
    )


def overall_incidence_year_ranges(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    ranges: Sequence[YearRange] = YEAR_RANGES,
) -> DataFrame:
    """Compute a cohort's overall incidence rate for several year ranges in one pass over the tables."""
    cdm = Cdm(spark, source)
    return incidence.compute_overall_incidence(
        select_cohort(cdm.cohort, cohort_id), cdm.periods, ranges
    )


def stratified_incidence_all_cohorts(
    spark: SparkSession,
    source: SourceLike,
    *,
    only_cohort: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every cohort's stratified incidence to the ``stratified_incidence`` table, partitioned by cohort.

    If ``only_cohort`` is set, only that partition is recomputed and overwritten. Returns the full stored table.
    """
    cdm = Cdm(spark, source)
    path = get_table_path(resolve_output_folder(spark, out_dir), "stratified_incidence")
    if only_cohort is None:
        return write_partitioned(
            repartition_across_cores(
                _compute_all_cohort_incidence(cdm), "cohort_definition_id"
            ),
            path,
            "cohort_definition_id",
        )
    cohort = select_cohort(cdm.cohort, only_cohort)
    incidence_df = incidence.stratified_incidence_by_cohort(
        cohort, cdm.person, cdm.periods, cdm.concept
    )
    return replace_partition(incidence_df, path, "cohort_definition_id", only_cohort)


def overall_incidence_all_cohorts(
    spark: SparkSession, source: SourceLike, *, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute every cohort's overall rate, alongside a rate corrected for truncation, overlaps and placeholder dates."""
    cdm = Cdm(spark, source)
    return incidence.compute_overall_incidence_by_cohort(
        cdm.cohort, cdm.periods, build_observation_spans(cdm.periods, window)
    )


def case_attrition(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each cohort's cases included in stratified incidence and those excluded, by reason."""
    cdm = Cdm(spark, source)
    return incidence.compute_case_attrition(
        cdm.cohort, cdm.person, cdm.periods, cdm.concept
    )


def shareable_incidence_export(
    spark: SparkSession,
    source: SourceLike,
    *,
    smallest_shown: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Export every cohort's stratified incidence with small-cell suppression, for external sharing.

    Writes one CSV per cohort to the ``shareable`` folder. Suppressed values are written as empty fields, never as 0.
    """
    cdm = Cdm(spark, source)
    source_name = cdm.source_name
    suppressed_df = checkpoint(
        summaries.suppress_small_counts(
            _compute_all_cohort_incidence(cdm), smallest_shown
        )
    )
    output_folder = f"{resolve_output_folder(spark, out_dir)}/shareable"
    write_csv_per_cohort(
        suppressed_df,
        output_folder,
        source_name,
        "stratified",
        strata.STRATUM_COLUMNS,
        null="",
    )
    return suppressed_df


def incidence_margins(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute every cohort's incidence with 95% confidence intervals for each subtotal of year, gender and age band."""
    cdm = Cdm(spark, source)
    return incidence.compute_incidence_margins(
        cdm.cohort, cdm.person, cdm.periods, cdm.concept
    )


def standardized_incidence(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute every cohort's yearly incidence, standardized by age and gender so that years are comparable."""
    return summaries.standardize_incidence(
        _compute_all_cohort_incidence(Cdm(spark, source))
    )


def incidence_trend(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the average annual change in incidence for each cohort, gender and age band with cases in at least three years."""
    cdm = Cdm(spark, source)
    population = strata.count_population_by_stratum(
        cdm.person, cdm.periods, cdm.concept
    )
    cases = strata.count_cases_by_stratum(cdm.cohort, cdm.person, cdm.concept)
    return summaries.fit_yearly_trend(
        incidence.join_cases_to_population(population, cases, "inner")
    )


def susceptible_incidence(
    spark: SparkSession, source: SourceLike, *, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute every cohort's first-ever incidence among people with no history of the condition."""
    cdm = Cdm(spark, source)
    counts = first_ever.compute_first_ever_counts(
        cdm.cohort, cdm.person, cdm.periods, cdm.concept, window
    )
    return first_ever.compute_susceptible_incidence(counts)


def person_time_incidence(
    spark: SparkSession, source: SourceLike, *, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute every cohort's first-ever incidence per 100,000 person-years, using exact days at risk."""
    cdm = Cdm(spark, source)
    return compute_population_rates(cdm, cdm.cohort, window)


def annual_prevalence(
    spark: SparkSession, source: SourceLike, *, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute every cohort's annual period prevalence and mid-year point prevalence among observed people."""
    cdm = Cdm(spark, source)
    return occurrence.annual_prevalence(cdm.cohort, cdm.periods, window)


def monthly_incidence(
    spark: SparkSession, source: SourceLike, *, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute every cohort's monthly incidence, with a trailing 12-month value that removes seasonality."""
    cdm = Cdm(spark, source)
    return occurrence.monthly_incidence(cdm.cohort, cdm.periods, window)


def recurrent_event_rate(
    spark: SparkSession,
    source: SourceLike,
    *,
    clean_days: int = 90,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute every cohort's recurrent event rate, merging episodes within ``clean_days`` of a counted event into it."""
    cdm = Cdm(spark, source)
    spans = build_observation_spans(cdm.periods, window)
    hot_keys = people_with_many_periods(cdm.periods)
    return occurrence.recurrent_event_rate(cdm.cohort, spans, clean_days, hot_keys)


def site_pooled_incidence(
    spark: SparkSession, source: SourceLike, *, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Pool each cohort's rate across contributing sites and estimate between-site heterogeneity (``tau2``)."""
    cdm = Cdm(spark, source)
    person_sites = cdm.table("person", "person_id", "care_site_id")
    spans = build_observation_spans(cdm.periods, window)
    hot_keys = people_with_many_periods(cdm.periods)
    return occurrence.pool_site_rates(
        occurrence.compute_site_rates(cdm.cohort, person_sites, spans, hot_keys)
    )


def _compute_all_cohort_incidence(cdm: Cdm) -> DataFrame:
    return incidence.stratified_incidence_by_cohort(
        cdm.cohort, cdm.person, cdm.periods, cdm.concept
    )
