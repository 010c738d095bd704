"""Observed versus expected cases, based on population-wide rates (indirect standardization).

``rates`` is the output of :func:`cohortlens.operators.first_ever.compute_person_time_incidence`. Each
follow-up day contributes the background risk of the person's stratum in that calendar year.
"""

from pyspark.sql import DataFrame

from cohortlens.functions.columns import alias_columns, sum_columns
from cohortlens.functions.dates import age_decile
from cohortlens.functions.rates import proportion
from cohortlens.operators.intervals import split_by_year
from cohortlens.operators.risk import affected_users
from cohortlens.operators.skew import broadcast_if_small
from cohortlens.operators.strata import (
    IS_KNOWN_STRATUM,
    STRATUM_COLUMNS,
    get_gender_names,
    aggregate_by_stratum,
    with_demographics,
)
from cohortlens.sources.storage import checkpoint


def compute_observed_expected(
    at_risk: DataFrame, person: DataFrame, concept: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute each drug's users at risk, observed cases, and cases expected from background risk, for one outcome."""
    followup_by_stratum = aggregate_by_stratum(
        _split_followup_by_year(
            with_demographics(at_risk, person), "index_date", "index_date + itt_days"
        ),
        concept,
        ["drug_concept_id"],
        at_risk="count_if(first_day = index_date)",
        observed="count_if(first_day = index_date AND itt_case)",
        days="sum(days)",
    )
    return (
        followup_by_stratum.filter(IS_KNOWN_STRATUM)
        .join(_compute_daily_risks(rates), STRATUM_COLUMNS, "left")
        .groupBy("drug_concept_id")
        .agg(
            *sum_columns("at_risk", "observed"),
            *alias_columns(expected="coalesce(sum(days * daily_risk), 0D)"),
        )
        .withColumn("ratio", proportion("observed", "expected"))
    )


def compute_observed_expected_by_outcome(
    users: DataFrame,
    cohort: DataFrame,
    person: DataFrame,
    concept: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Compute ``observed`` and ``expected`` cases for every drug-outcome pair with a positive expected count.

    Each drug's full follow-up is aggregated once by stratum. Each outcome's daily risks are applied to
    those totals, and the days on which its cohort members were no longer at risk are subtracted.
    """
    pair_keys = ["drug_concept_id", "outcome_cohort_id"]
    stratum_keys = ["index_year", "gender_concept_id", "age_decile"]
    risks_by_gender_id = (
        _compute_daily_risks(rates)
        .join(get_gender_names(person, concept), "gender")
        .drop("gender")
    )
    daily_risks = broadcast_if_small(checkpoint(risks_by_gender_id))
    users_with_demographics = with_demographics(users, person)
    uncorrected_totals = (
        _split_followup_by_year(
            users_with_demographics, "index_date", "observation_end"
        )
        .groupBy("drug_concept_id", *stratum_keys)
        .agg(*sum_columns("days"))
        .join(daily_risks, stratum_keys)
        .groupBy(pair_keys)
        .agg(*sum_columns("days"), *alias_columns(expected="sum(days * daily_risk)"))
    )
    corrections = (
        _split_followup_by_year(
            affected_users(users_with_demographics, cohort),
            "greatest(index_date, outcome_date)",
            "observation_end",
        )
        .join(daily_risks, ["outcome_cohort_id", *stratum_keys])
        .groupBy(pair_keys)
        .agg(
            *alias_columns(
                observed="count_if(first_day = outcome_date AND outcome_date > index_date)",
                days_lost="sum(days)",
                expected_lost="sum(days * daily_risk)",
            )
        )
    )
    # Test for remaining time at risk with integer day counts; subtracting floating-point sums would be inexact.
    return (
        uncorrected_totals.join(corrections, pair_keys, "left")
        .fillna(0)
        .filter("days > days_lost")
        .selectExpr(*pair_keys, "observed", "expected - expected_lost AS expected")
    )


def _split_followup_by_year(df: DataFrame, start: str, end: str) -> DataFrame:
    """Split the ``days`` from ``start`` (exclusive) to ``end`` (inclusive) by ``index_year`` and ``age_decile``."""
    days_sql = f"datediff(last_day, greatest(first_day - 1, {start}))"
    return split_by_year(df, start, end).select(
        "*", *alias_columns(days=days_sql, age_decile=age_decile("index_year"))
    )


def _compute_daily_risks(rates: DataFrame) -> DataFrame:
    return rates.filter("cases > 0").selectExpr(
        "cohort_definition_id AS outcome_cohort_id",
        *STRATUM_COLUMNS,
        "cases / person_days AS daily_risk",
    )
