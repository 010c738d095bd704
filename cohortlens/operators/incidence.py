"""Stratified and overall incidence, where every episode counts and prior cases stay in the denominator."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count_if,
    expr,
    lag,
    lit,
    when,
)

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.dates import age_decile, completed_years_between
from cohortlens.functions.rates import (
    rate_per_100k_from_days,
    proportion,
    rate_per_100k,
    wilson_interval,
)
from cohortlens.operators import strata
from cohortlens.operators.cohorts import (
    build_cohort_year_grid,
    get_episode_dates,
    get_episode_years,
)
from cohortlens.operators.intervals import join_on_person
from cohortlens.operators.observation import (
    OBSERVED_IN_YEAR,
    join_to_spans,
    build_observed_year_bitmaps,
    people_with_many_periods,
)
from cohortlens.operators.strata import (
    COHORT_STRATUM_COLUMNS,
    IS_KNOWN_STRATUM,
    STRATUM_COLUMNS,
)
from cohortlens.operators.vocabulary import with_concept_name
from cohortlens.study import ALL_YEARS, YearRange

_PERIOD_DATE_COLUMNS = ("observation_period_start_date", "observation_period_end_date")


def join_cases_to_population(
    population: DataFrame, cases: DataFrame, how: str = "left"
) -> DataFrame:
    """Join case counts to population counts and compute incidence.

    With the default left join, cases in a stratum with no population are dropped. A stratum with no cases has
    a null count, as does one with a null gender or age band, since null join keys never match.
    """
    keys = [name for name in cases.columns if name != "person_count"]
    join_keys = [name for name in keys if name in population.columns]
    return population.join(cases, join_keys, how).select(
        *keys,
        "person_count",
        "total_count",
        proportion("person_count", "total_count").alias("incidence"),
    )


def compute_stratified_incidence(
    cohort: DataFrame,
    person: DataFrame,
    periods: DataFrame,
    concept: DataFrame,
    years: YearRange = ALL_YEARS,
) -> DataFrame:
    """Compute the proportion of each stratum's observed people who start an episode. Expects a single cohort."""
    cases = strata.count_cases_by_stratum(cohort, person, concept, years).drop(
        "cohort_definition_id"
    )
    return join_cases_to_population(
        strata.count_population_by_stratum(person, periods, concept, years), cases
    )


def stratified_incidence_by_cohort(
    cohort: DataFrame,
    person: DataFrame,
    periods: DataFrame,
    concept: DataFrame,
    years: YearRange = ALL_YEARS,
) -> DataFrame:
    """Compute stratified incidence for every cohort in the table, using a shared denominator."""
    population = strata.count_population_by_stratum(person, periods, concept, years)
    population_by_cohort = build_cohort_year_grid(
        cohort, strata.get_reported_years(periods, years)
    ).join(population, "index_year")
    return join_cases_to_population(
        population_by_cohort,
        strata.count_cases_by_stratum(cohort, person, concept, years),
    )


def count_cohort_persons(
    cohort: DataFrame, year_ranges: Sequence[YearRange]
) -> DataFrame:
    """Count distinct subjects with an episode starting in each year range. Returns one row with an array column."""
    range_conditions = [years.encloses("cohort_start_date") for years in year_ranges]
    return (
        cohort.filter(reduce(operator.or_, range_conditions))
        .groupBy("subject_id")
        .agg(
            *(
                bool_or(condition).alias(f"in_range_{i}")
                for i, condition in enumerate(range_conditions)
            )
        )
        .agg(
            array(*(count_if(f"in_range_{i}") for i in range(len(year_ranges)))).alias(
                "person_count"
            )
        )
    )


def compute_observed_person_time(
    periods: DataFrame, year_ranges: Sequence[YearRange]
) -> DataFrame:
    """Sum the completed years of periods fully contained in each year range. Returns one row with an array column.

    Years are truncated per period row before summing. Rows are not validated, deduplicated or merged.
    """
    range_conditions = [years.encloses(*_PERIOD_DATE_COLUMNS) for years in year_ranges]
    period_years = completed_years_between(*_PERIOD_DATE_COLUMNS)
    return periods.filter(reduce(operator.or_, range_conditions)).agg(
        array(
            *(F.sum(when(condition, period_years)) for condition in range_conditions)
        ).alias("person_years")
    )


def compute_overall_incidence(
    cohort: DataFrame,
    periods: DataFrame,
    year_ranges: Sequence[YearRange] = (ALL_YEARS,),
) -> DataFrame:
    """Compute a single cohort's distinct subjects per 100,000 completed person-years, with one row per year range."""
    return (
        count_cohort_persons(cohort, year_ranges)
        .select(
            lit([years.first for years in year_ranges])
            .cast("array<int>")
            .alias("year_start"),
            lit([years.last for years in year_ranges])
            .cast("array<int>")
            .alias("year_end"),
            "person_count",
            compute_observed_person_time(periods, year_ranges)
            .scalar()
            .alias("person_years"),
        )
        .selectExpr(
            "inline(arrays_zip(year_start, year_end, person_count, person_years))"
        )
        .withColumn(
            "incidence_per_100k_years", rate_per_100k("person_count", "person_years")
        )
    )


def compute_overall_incidence_by_cohort(
    cohort: DataFrame, periods: DataFrame, spans: DataFrame
) -> DataFrame:
    """Compute each cohort's overall rate, along with a rate based on observed cases and exact observed days."""
    subject_counts = cohort.groupBy("cohort_definition_id").agg(
        *alias_columns(person_count="count(DISTINCT subject_id)")
    )
    observed_case_counts = (
        join_to_spans(
            get_episode_dates(cohort), spans, people_with_many_periods(periods)
        )
        .groupBy("cohort_definition_id")
        .agg(*alias_columns(observed_cases="count(DISTINCT person_id)"))
    )
    return (
        subject_counts.join(observed_case_counts, "cohort_definition_id", "left")
        .fillna(0, "observed_cases")
        .withColumns(
            {
                "person_years": periods.agg(
                    F.sum(completed_years_between(*_PERIOD_DATE_COLUMNS))
                ).scalar(),
                "observed_days": spans.selectExpr(
                    "coalesce(sum(span_days), 0)"
                ).scalar(),
            }
        )
        .select(
            "cohort_definition_id",
            "person_count",
            "person_years",
            rate_per_100k("person_count", "person_years").alias(
                "incidence_per_100k_years"
            ),
            "observed_cases",
            "observed_days",
            rate_per_100k_from_days("observed_cases", "observed_days").alias(
                "observed_rate_per_100k"
            ),
        )
    )


def compute_incidence_margins(
    cohort: DataFrame, person: DataFrame, periods: DataFrame, concept: DataFrame
) -> DataFrame:
    """Compute incidence with Wilson confidence intervals for every subtotal of year, gender and age band.

    Each person is counted once per subtotal: across years, only their first year counts, overall or within an
    age band. This makes every subtotal a plain sum, so the cube runs on strata instead of person-level rows.
    """
    years = strata.get_reported_years(periods)
    population = _count_first_years(
        strata.build_observed_person_years(person, periods), concept, [], "total"
    )
    case_years = join_on_person(
        get_episode_years(cohort)
        .distinct()
        .filter(array_contains(years, col("index_year"))),
        strata.with_demographics(build_observed_year_bitmaps(periods, years), person),
        OBSERVED_IN_YEAR,
    )
    cases = _count_first_years(case_years, concept, ["cohort_definition_id"], "person")
    grouping_sets = [
        [
            "cohort_definition_id",
            *(name for bit, name in enumerate(STRATUM_COLUMNS) if bitmask >> bit & 1),
        ]
        for bitmask in range(2 ** len(STRATUM_COLUMNS))
    ]
    distinct_count_template = """CASE WHEN grouping(index_year) = 0 THEN sum({0}_in_year)
                              WHEN grouping(age_decile) = 0 THEN sum({0}_new_in_band)
                              ELSE sum({0}_new) END"""
    ci_low, ci_high = wilson_interval("person_count", "total_count")
    return (
        build_cohort_year_grid(cohort, years)
        .join(population.filter(IS_KNOWN_STRATUM), "index_year")
        .join(cases, COHORT_STRATUM_COLUMNS, "left")
        .groupingSets(grouping_sets, *COHORT_STRATUM_COLUMNS)
        .agg(
            *alias_columns(
                person_count=f"coalesce({distinct_count_template.format('person')}, 0)",
                total_count=distinct_count_template.format("total"),
            )
        )
        .withColumns(
            {
                "incidence": proportion("person_count", "total_count"),
                "ci_low": ci_low,
                "ci_high": ci_high,
            }
        )
    )


def _count_first_years(
    person_years: DataFrame, concept: DataFrame, keys: list[str], prefix: str
) -> DataFrame:
    """Count each stratum's people: in total, in their first year of the age band, and in their first year overall."""
    person_window = Window.partitionBy("person_id", *keys).orderBy("index_year")
    lagged_years = person_years.withColumn(
        "previous_year", lag("index_year").over(person_window)
    ).withColumn("previous_band", age_decile("previous_year"))
    aggregations = {
        f"{prefix}_in_year": "count(*)",
        f"{prefix}_new_in_band": "count_if(previous_band IS DISTINCT FROM age_decile)",
        f"{prefix}_new": "count_if(previous_year IS NULL)",
    }
    return strata.aggregate_by_stratum(lagged_years, concept, keys, **aggregations)


def compute_case_attrition(
    cohort: DataFrame, person: DataFrame, periods: DataFrame, concept: DataFrame
) -> DataFrame:
    """Count each cohort's cases (one per person and year) by inclusion or exclusion reason in stratified incidence."""
    years = strata.get_reported_years(periods)
    cases = (
        get_episode_years(cohort)
        .distinct()
        .join(person.selectExpr("*", "true AS has_person"), "person_id", "left")
    )
    case_counts = (
        join_on_person(
            cases, build_observed_year_bitmaps(periods, years), OBSERVED_IN_YEAR, "left"
        )
        .groupBy(
            "cohort_definition_id",
            "index_year",
            "gender_concept_id",
            "has_person",
            *alias_columns(
                age_decile=age_decile("index_year"), observed="year_bits IS NOT NULL"
            ),
        )
        .agg(*alias_columns(cases="count(*)"))
    )
    known_genders = concept.selectExpr(
        "concept_id AS gender_concept_id", "true AS has_concept"
    )
    attrition_reason = """CASE WHEN index_year IS NULL THEN 'undated'
                   WHEN has_person IS NULL THEN 'unknown_person'
                   WHEN has_concept IS NULL THEN 'unknown_gender'
                   WHEN gender IS NULL OR age_decile IS NULL THEN 'null_stratum'
                   WHEN NOT array_contains(reported_years, index_year) THEN 'year_not_reported'
                   WHEN total_count IS NULL THEN 'no_population'
                   WHEN NOT observed THEN 'counted_unobserved'
                   ELSE 'counted' END"""
    return (
        with_concept_name(case_counts, concept, "gender_concept_id", "gender", "left")
        .join(known_genders, "gender_concept_id", "left")
        .join(
            strata.count_population_by_stratum(person, periods, concept),
            STRATUM_COLUMNS,
            "left",
        )
        .withColumn("reported_years", years)
        .withColumn("fate", expr(attrition_reason))
        .groupBy("cohort_definition_id", "fate")
        .agg(*alias_columns(cases="sum(cases)"))
    )
