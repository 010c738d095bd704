"""Rate ratio estimation for all drugs at once, using the self-controlled case series and Cox regression.

With exposure as the only covariate, both likelihoods are maximized at the ratio r that solves

    sum(events * r * exposed / (r * exposed + unexposed)) = sum(exposed_events)

where each term is a person in the case series and a risk set in Cox regression.
"""

import math

import numpy as np
import pandas as pd
from numpy.polynomial import Polynomial, polynomial
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lead, pandas_udf, when
from pyspark.sql.types import DoubleType

from cohortlens.functions.columns import alias_columns, sum_columns
from cohortlens.functions.dates import age_decile
from cohortlens.models.glm import logistic
from cohortlens.operators.cohorts import get_episode_dates
from cohortlens.operators.exposures import USER_KEYS, get_valid_era_intervals
from cohortlens.operators.intervals import merge_intervals
from cohortlens.operators.observation import filter_observed
from cohortlens.operators.risk import life_table
from cohortlens.operators.skew import hot_keys, lookup_join, salted_join
from cohortlens.operators.strata import with_demographics
from cohortlens.sources.storage import checkpoint

# A term is at most 1/32 from its bin centre, so six Taylor terms give an error of about 1e-12.
_BINS_PER_LOG_UNIT = 16
_NUM_MOMENTS = 6
_LOG_RATIO_LIMIT = 64.0
_BISECTION_STEPS = 56
# Width of the follow-up buckets used in the range join between case days and risk sets.
_BUCKET_DAYS = 16


def solve_rate_ratios(terms: DataFrame) -> DataFrame:
    """Return the number of ``terms``, total ``events`` and ``exposed_events``, and the ``ratio`` for each drug.

    A term depends on r only through the logistic function of ``ln r + ln(exposed / unexposed)``. Terms
    are binned by the second summand, and each bin stores the moments needed for a Taylor expansion
    about its centre. A single pass reduces each drug to a few hundred bins, regardless of its user
    count, and root finding runs on those bins. The ratio is null if no event, or every event, is exposed.
    """
    moments_sql = ", ".join(
        f"sum(events{' * offset' * power})" for power in range(_NUM_MOMENTS)
    )
    return (
        terms.selectExpr("*", "ln(exposed / unexposed) AS log_odds")
        .selectExpr("*", f"int(rint(log_odds * {_BINS_PER_LOG_UNIT})) AS bin")
        .selectExpr("*", f"log_odds - bin / {_BINS_PER_LOG_UNIT} AS offset")
        .groupBy("drug_concept_id", "bin")
        .agg(
            *sum_columns("events", "exposed_events"),
            *alias_columns(
                terms="count(*)",
                summary=f"array(bin / {_BINS_PER_LOG_UNIT}, {moments_sql})",
            ),
        )
        .groupBy("drug_concept_id")
        .agg(
            *sum_columns("terms", "events", "exposed_events"),
            *alias_columns(bins="flatten(sort_array(collect_list(summary)))"),
        )
        .withColumn(
            "ratio",
            when(
                expr("exposed_events BETWEEN 1 AND events - 1"),
                _solve_by_bisection("bins", "exposed_events"),
            ),
        )
        .drop("bins")
    )


def _build_taylor_coefficients() -> np.ndarray:
    """Return a matrix whose row k is the logistic function's k-th Taylor coefficient, as a polynomial in its value."""
    coefficients = np.zeros((_NUM_MOMENTS, _NUM_MOMENTS + 1))
    derivative = Polynomial([0, 1])
    for order in range(_NUM_MOMENTS):
        coefficients[order, : order + 2] = derivative.coef / math.factorial(order)
        derivative = derivative.deriv() * Polynomial([0, 1, -1])
    return coefficients


@pandas_udf(DoubleType())
def _solve_by_bisection(bins: pd.Series, exposed_events: pd.Series) -> pd.Series:
    """Solve for the rate ratio by bisection, vectorized over all drugs in a batch."""
    summaries = np.concatenate(bins.to_list()).reshape(-1, _NUM_MOMENTS + 1)
    drug_index = np.repeat(np.arange(len(bins)), bins.map(len) // (_NUM_MOMENTS + 1))
    centres = summaries[:, 0]
    coefficients = (summaries[:, 1:] @ _build_taylor_coefficients()).T
    log_ratio = np.zeros(len(bins))
    step = _LOG_RATIO_LIMIT
    for _ in range(_BISECTION_STEPS):
        expected = polynomial.polyval(
            logistic(log_ratio[drug_index] + centres), coefficients, tensor=False
        )
        step /= 2
        log_ratio += np.where(
            np.bincount(drug_index, expected) < exposed_events, step, -step
        )
    return pd.Series(np.exp(log_ratio))


def fit_self_controlled_case_series(
    eras: DataFrame, spans: DataFrame, outcome: DataFrame
) -> DataFrame:
    """Estimate each drug's within-person episode rate ratio, using people with both exposed and unexposed days."""
    events = filter_observed(get_episode_dates(outcome), spans, "episode_date")
    # Union each case's spans and events so that a single join yields both exposed days and exposed events.
    timelines = checkpoint(
        spans.selectExpr(
            "person_id",
            "span_start AS first_day",
            "span_end AS last_day",
            "span_days",
            "0 AS is_event",
        )
        .union(events.selectExpr("person_id", "episode_date", "episode_date", "0", "1"))
        .selectExpr(
            "*",
            "sum(is_event) OVER (PARTITION BY person_id) AS events",
            "sum(span_days) OVER (PARTITION BY person_id) AS observed_days",
        )
        .where("events > 0")
    )
    case_eras = lookup_join(
        get_valid_era_intervals(eras),
        timelines.select("person_id").distinct(),
        "person_id",
    )
    terms = (
        salted_join(
            merge_intervals(case_eras, USER_KEYS),
            timelines,
            "person_id",
            condition="starts <= last_day AND ends >= first_day",
            hot=hot_keys(eras, "person_id"),
        )
        .groupBy(*USER_KEYS, "events", "observed_days")
        .agg(
            *alias_columns(
                exposed="sum((1 - is_event) * (datediff(least(ends, last_day), greatest(starts, first_day)) + 1))",
                exposed_events="sum(is_event)",
            )
        )
        .selectExpr("*", "observed_days - exposed AS unexposed")
        .where("unexposed > 0")
    )
    return solve_rate_ratios(terms).selectExpr(
        "drug_concept_id",
        "terms AS people",
        "events AS event_count",
        "exposed_events",
        "ratio AS rate_ratio",
    )


def estimate_hazard_ratios(at_risk: DataFrame, person: DataFrame) -> DataFrame:
    """Estimate each drug's Cox hazard ratio against the most used drug, stratified by age band, with Breslow ties.

    Drugs are joined to the comparator as life tables, with one row per age band and day, which avoids
    a person-level join.
    """
    at_risk_with_age = with_demographics(
        at_risk, person.where("year_of_birth IS NOT NULL")
    ).withColumn("age_decile", age_decile("year(index_date)"))
    followup_desc_window = Window.partitionBy("drug_concept_id", "age_decile").orderBy(
        desc("followup_day")
    )
    life_tables = checkpoint(
        life_table(at_risk_with_age, "drug_concept_id", "age_decile").withColumn(
            "same_since",
            lead("followup_day", default=-1).over(followup_desc_window) + 1,
        )
    )
    drug_totals = life_tables.groupBy("drug_concept_id").agg(
        *alias_columns(at_risk="sum(leaving)", cases="sum(cases)")
    )
    comparator_id = drug_totals.selectExpr(
        "min_by(drug_concept_id, struct(-at_risk, drug_concept_id))"
    ).scalar()
    is_comparator = col("drug_concept_id") == comparator_id
    target = life_tables.where(~is_comparator).withColumnRenamed("at_risk", "exposed")
    comparator = (
        life_tables.where(is_comparator)
        .drop("drug_concept_id")
        .withColumnRenamed("at_risk", "unexposed")
    )
    common_columns = ["drug_concept_id", "exposed", "unexposed", "cases AS events"]
    terms = (
        _with_risk_set(target, comparator)
        .selectExpr(*common_columns, "cases AS exposed_events")
        .union(_with_risk_set(comparator, target).selectExpr(*common_columns, "0"))
    )
    return (
        drug_totals.where(~is_comparator)
        .join(solve_rate_ratios(terms), "drug_concept_id", "left")
        .withColumn("comparator_id", comparator_id)
        .selectExpr(
            "drug_concept_id",
            "comparator_id",
            "at_risk",
            "cases",
            "ratio AS hazard_ratio",
        )
    )


def _with_risk_set(arm: DataFrame, other_arm: DataFrame) -> DataFrame:
    """Join each day with cases in one arm's life table to the other arm's risk set on that day."""
    bucketed_risk_sets = (
        other_arm.drop("cases", "leaving")
        .withColumnsRenamed({"same_since": "first_day", "followup_day": "last_day"})
        .selectExpr(
            "*",
            f"explode(sequence(first_day div {_BUCKET_DAYS}, last_day div {_BUCKET_DAYS})) AS block",
        )
    )
    return (
        arm.where("cases > 0")
        .selectExpr("*", f"followup_day div {_BUCKET_DAYS} AS block")
        .join(bucketed_risk_sets, ["age_decile", "block"])
        .where("followup_day BETWEEN first_day AND last_day")
    )
