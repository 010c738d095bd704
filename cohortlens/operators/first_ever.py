"""First-ever incidence, where people leave the at-risk population at onset."""

from pyspark.sql import DataFrame

from cohortlens.functions.rates import rate_per_100k_from_days, proportion
from cohortlens.operators.cohorts import build_cohort_year_grid, get_onsets
from cohortlens.operators.intervals import split_by_year
from cohortlens.operators.observation import build_observation_spans, with_previous_end
from cohortlens.operators.strata import (
    COHORT_STRATUM_COLUMNS,
    IS_KNOWN_STRATUM,
    aggregate_by_stratum,
    with_demographics,
)
from cohortlens.study import STUDY_WINDOW, StudyWindow

_IS_FIRST_SPAN_OF_YEAR = "year(previous_end) IS DISTINCT FROM index_year"


def compute_first_ever_counts(
    cohort: DataFrame,
    person: DataFrame,
    periods: DataFrame,
    concept: DataFrame,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Count observed onsets (``cases``), ``susceptible`` people and ``person_days`` at risk per cohort and stratum.

    The population is aggregated once, then each cohort's post-onset people and days are subtracted.
    The cost therefore scales with people plus cohort members rather than people times cohorts.
    """
    spans = with_demographics(
        with_previous_end(build_observation_spans(periods, window)), person
    )
    population = aggregate_by_stratum(
        split_by_year(spans, "span_start", "span_end"),
        concept,
        people=f"count_if({_IS_FIRST_SPAN_OF_YEAR})",
        days="sum(datediff(last_day, first_day) + 1)",
    )
    post_onset_spans = spans.join(get_onsets(cohort), "person_id").filter(
        "onset <= span_end"
    )
    post_onset_counts = aggregate_by_stratum(
        split_by_year(post_onset_spans, "greatest(span_start, onset)", "span_end"),
        concept,
        ["cohort_definition_id"],
        cases="count_if(onset = first_day)",
        people_lost=f"count_if({_IS_FIRST_SPAN_OF_YEAR} AND index_year > year(onset))",
        days_lost="sum(datediff(last_day, first_day) + if(onset = first_day, 0, 1))",
    )
    return (
        build_cohort_year_grid(cohort, window.years())
        .join(population.filter(IS_KNOWN_STRATUM), "index_year")
        .join(post_onset_counts, COHORT_STRATUM_COLUMNS, "left")
        .selectExpr(
            *COHORT_STRATUM_COLUMNS,
            "coalesce(cases, 0) AS cases",
            "people - coalesce(people_lost, 0) AS susceptible",
            "days - coalesce(days_lost, 0) AS person_days",
        )
    )


def compute_susceptible_incidence(counts: DataFrame) -> DataFrame:
    """Compute incidence among people with no onset in an earlier year, from :func:`compute_first_ever_counts`."""
    return (
        counts.filter("susceptible > 0")
        .selectExpr(*COHORT_STRATUM_COLUMNS, "susceptible", "cases AS new_cases")
        .withColumn("incidence", proportion("new_cases", "susceptible"))
    )


def compute_person_time_incidence(counts: DataFrame) -> DataFrame:
    """Compute new cases per 100,000 person-years at risk, from :func:`compute_first_ever_counts`."""
    return counts.filter("person_days > 0").select(
        *COHORT_STRATUM_COLUMNS,
        "cases",
        "person_days",
        rate_per_100k_from_days("cases", "person_days").alias("rate_per_100k"),
    )
