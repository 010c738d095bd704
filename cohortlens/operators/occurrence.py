"""Cohort occurrence within observation spans: prevalence, monthly incidence, recurrence and site rates.

``hot`` holds the skewed person ids returned by :func:`cohortlens.operators.observation.people_with_many_periods`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.dates import month_index, month_start
from cohortlens.functions.rates import Z_95, rate_per_100k_from_days, proportion
from cohortlens.operators.cohorts import (
    build_cohort_year_grid,
    get_episode_intervals,
    get_episode_dates,
)
from cohortlens.operators.intervals import split_by_year
from cohortlens.operators.observation import (
    SPAN_DATE_COLUMNS,
    join_to_spans,
    build_observation_spans,
    people_with_many_periods,
    with_previous_end,
)
from cohortlens.operators.skew import overlap_join
from cohortlens.study import STUDY_WINDOW, StudyWindow

_COHORT_ID_COLUMN = "cohort_definition_id"
_CONTAINS_MIDYEAR = "make_date(index_year, 7, 1) BETWEEN first_day AND last_day"


def annual_prevalence(
    cohort: DataFrame, periods: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute period prevalence (any observed day) and point prevalence (1 July) per cohort and year."""
    spans = build_observation_spans(periods, window)
    observed_counts = (
        split_by_year(with_previous_end(spans), "span_start", "span_end")
        .groupBy("index_year")
        .agg(
            *alias_columns(
                observed="count_if(year(previous_end) IS DISTINCT FROM index_year)",
                midyear_observed=f"count_if({_CONTAINS_MIDYEAR})",
            )
        )
    )
    episodes = (
        get_episode_intervals(cohort)
        .groupBy(_COHORT_ID_COLUMN, "person_id", "starts")
        .agg(*alias_columns(ends="max(ends)"))
    )
    observed_episodes = overlap_join(
        episodes,
        spans,
        ("starts", "ends"),
        SPAN_DATE_COLUMNS,
        people_with_many_periods(periods),
    )
    prevalent_counts = (
        split_by_year(
            observed_episodes, "greatest(starts, span_start)", "least(ends, span_end)"
        )
        .groupBy(_COHORT_ID_COLUMN, "index_year", "person_id")
        .agg(*alias_columns(at_midyear=f"bool_or({_CONTAINS_MIDYEAR})"))
        .groupBy(_COHORT_ID_COLUMN, "index_year")
        .agg(
            *alias_columns(
                prevalent="count(*)", midyear_prevalent="count_if(at_midyear)"
            )
        )
    )
    return (
        build_cohort_year_grid(cohort, window.years())
        .join(observed_counts, "index_year")
        .join(prevalent_counts, [_COHORT_ID_COLUMN, "index_year"], "left")
        .fillna(0, ["prevalent", "midyear_prevalent"])
        .select(
            _COHORT_ID_COLUMN,
            "index_year",
            "observed",
            "prevalent",
            proportion("prevalent", "observed").alias("period_prevalence"),
            "midyear_observed",
            "midyear_prevalent",
            proportion("midyear_prevalent", "midyear_observed").alias(
                "point_prevalence"
            ),
        )
    )


def monthly_incidence(
    cohort: DataFrame, periods: DataFrame, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Compute each cohort's monthly and trailing 12-month incidence per 1,000 observed people."""
    spans = build_observation_spans(periods, window)
    # If two of a person's spans overlap the same month, count that month only for the earlier span.
    first_month = greatest(month_index("span_start"), month_index("previous_end") + 1)
    observed_counts = (
        with_previous_end(spans)
        .groupBy(
            *alias_columns(first_month=first_month, last_month=month_index("span_end"))
        )
        .agg(*alias_columns(people="count(*)"))
        .filter("first_month <= last_month")
        .selectExpr("explode(sequence(first_month, last_month)) AS month", "people")
        .groupBy("month")
        .agg(*alias_columns(total_count="sum(people)", index_year="int(month div 12)"))
    )
    case_counts = (
        join_to_spans(
            get_episode_dates(cohort), spans, people_with_many_periods(periods)
        )
        .groupBy(_COHORT_ID_COLUMN, *alias_columns(month=month_index("episode_date")))
        .agg(*alias_columns(person_count="count(DISTINCT person_id)"))
    )
    trailing_window = (
        Window.partitionBy(_COHORT_ID_COLUMN).orderBy("month").rangeBetween(-11, 0)
    )
    return (
        build_cohort_year_grid(cohort, window.years())
        .join(observed_counts, "index_year")
        .join(case_counts, [_COHORT_ID_COLUMN, "month"], "left")
        .fillna(0, "person_count")
        .select(
            _COHORT_ID_COLUMN,
            month_start("month").alias("month_start"),
            "person_count",
            "total_count",
            *alias_columns(
                incidence_per_1000="1000D * person_count / total_count",
                trailing_per_1000=1000.0
                * F.sum("person_count").over(trailing_window)
                / F.sum("total_count").over(trailing_window),
            ),
        )
    )


def apply_clean_window(cohort: DataFrame, clean_days: int) -> DataFrame:
    """Keep episode starts, as ``event_date``, that are more than ``clean_days`` after the person's previous event.

    Whether a start is kept depends on which earlier ones were, which a window function cannot express.
    Each person's distinct start dates (at most one per calendar day) are therefore sorted and reduced
    with ``aggregate``.
    """
    event_dates_expr = f"""
        aggregate(start_dates, slice(start_dates, 1, 1), (events, day) ->
            if(day > element_at(events, -1) + {clean_days:d}, array_append(events, day), events))"""
    return (
        get_episode_intervals(cohort)
        .groupBy(_COHORT_ID_COLUMN, "person_id")
        .agg(*alias_columns(start_dates="sort_array(collect_set(starts))"))
        .selectExpr(
            _COHORT_ID_COLUMN, "person_id", f"explode({event_dates_expr}) AS event_date"
        )
    )


def recurrent_event_rate(
    cohort: DataFrame, spans: DataFrame, clean_days: int, hot: dict[int, int]
) -> DataFrame:
    """Compute observed events per 100,000 person-years, excluding the ``clean_days`` after each from time at risk."""
    clean_window_end = f"event_date + {clean_days:d}"
    cohort_totals = (
        overlap_join(
            apply_clean_window(cohort, clean_days),
            spans,
            ("event_date", clean_window_end),
            SPAN_DATE_COLUMNS,
            hot,
        )
        .groupBy(_COHORT_ID_COLUMN, "person_id")
        .agg(
            *alias_columns(
                events="count_if(event_date >= span_start)",
                days_lost=f"sum(datediff(least({clean_window_end}, span_end), greatest(event_date, span_start - 1)))",
            )
        )
        .groupBy(_COHORT_ID_COLUMN)
        .agg(
            *alias_columns(
                event_count="sum(events)",
                people="count_if(events > 0)",
                repeat_people="count_if(events > 1)",
                days_lost="sum(days_lost)",
            )
        )
    )
    total_observed_days = spans.selectExpr("coalesce(sum(span_days), 0)").scalar()
    return (
        cohort.select(_COHORT_ID_COLUMN)
        .distinct()
        .join(cohort_totals, _COHORT_ID_COLUMN, "left")
        .fillna(0)
        .withColumn("person_days", total_observed_days - col("days_lost"))
        .withColumn(
            "rate_per_100k", rate_per_100k_from_days("event_count", "person_days")
        )
        .drop("days_lost")
    )


def compute_site_rates(
    cohort: DataFrame, person_sites: DataFrame, spans: DataFrame, hot: dict[int, int]
) -> DataFrame:
    """Compute observed ``cases`` and ``rate_per_100k`` for each cohort and ``care_site_id`` with at least one case."""
    site_spans = spans.join(
        person_sites.filter("care_site_id IS NOT NULL"), "person_id"
    )
    site_person_days = site_spans.groupBy("care_site_id").agg(
        *alias_columns(person_days="sum(span_days)")
    )
    return (
        join_to_spans(get_episode_dates(cohort), site_spans, hot)
        .groupBy(_COHORT_ID_COLUMN, "care_site_id")
        .agg(*alias_columns(cases="count(DISTINCT person_id)"))
        .join(site_person_days, "care_site_id")
        .withColumn("rate_per_100k", rate_per_100k_from_days("cases", "person_days"))
    )


def pool_site_rates(site_rates: DataFrame) -> DataFrame:
    """Pool each cohort's :func:`compute_site_rates` on the log scale with DerSimonian-Laird random effects.

    A log rate has variance 1/cases, so the case counts are also the fixed-effect weights.
    """
    cohort_window = f"OVER (PARTITION BY {_COHORT_ID_COLUMN})"
    tau2_numerator = f"sum(cases * pow(estimate - fixed_mean, 2)) {cohort_window} - (count(*) {cohort_window} - 1)"
    tau2_denominator = f"sum(cases * (all_cases - cases) / all_cases) {cohort_window}"
    return (
        site_rates.selectExpr(
            _COHORT_ID_COLUMN, "double(cases) AS cases", "ln(rate_per_100k) AS estimate"
        )
        .selectExpr("*", f"sum(cases) {cohort_window} AS all_cases")
        .selectExpr(
            "*", f"sum(cases * estimate) {cohort_window} / all_cases AS fixed_mean"
        )
        .selectExpr(
            "*",
            f"greatest(try_divide({tau2_numerator}, {tau2_denominator}), 0D) AS tau2",
        )
        .selectExpr("*", "1 / (1 / cases + tau2) AS weight")
        .groupBy(_COHORT_ID_COLUMN)
        .agg(
            *alias_columns(
                sites="count(*)",
                cases="bigint(sum(cases))",
                tau2="max(tau2)",
                pooled="sum(weight * estimate) / sum(weight)",
                margin=f"{Z_95}D / sqrt(sum(weight))",
            )
        )
        .selectExpr(
            _COHORT_ID_COLUMN,
            "sites",
            "cases",
            "tau2",
            "exp(pooled) AS pooled_per_100k",
            "exp(pooled - margin) AS ci_low",
            "exp(pooled + margin) AS ci_high",
        )
    )
