"""A Poisson model of each cohort's incidence by gender, age band and year.

``rates`` is the output of :func:`cohortlens.operators.first_ever.compute_person_time_incidence`.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cohortlens.models.glm import fit_counts
from cohortlens.operators.strata import COHORT_STRATUM_COLUMNS

RATE_FACTORS_SCHEMA = """cohort_definition_id bigint, central_year double, daily_rate double, annual_ratio double,
             gender_factors map<string, double>, age_factors map<bigint, double>"""

# Just large enough to keep the coefficient finite for a level with no cases; marginal totals shift by hundredths of a case.
_RIDGE_PENALTY = 1e-3


def fit_rate_factors(rates: DataFrame) -> DataFrame:
    """Return one ``RATE_FACTORS_SCHEMA`` row per cohort with a case. Each cohort is fitted separately within a task."""
    return rates.groupBy("cohort_definition_id").applyInPandas(
        _fit_cohort, RATE_FACTORS_SCHEMA
    )


def predict_cases(rates: DataFrame, factors: DataFrame) -> DataFrame:
    """Return the strata of the fitted cohorts, each with the case count predicted by the rate factors."""
    return rates.join(factors, "cohort_definition_id").selectExpr(
        *COHORT_STRATUM_COLUMNS,
        "cases",
        "person_days",
        """person_days * daily_rate * gender_factors[gender] * age_factors[age_decile]
           * pow(annual_ratio, index_year - central_year) AS fitted_cases""",
    )


def _fit_cohort(strata: pd.DataFrame) -> pd.DataFrame:
    if not strata.cases.any():
        return pd.DataFrame()
    strata = strata.sort_values(["index_year", "gender", "age_decile"])
    central_year = np.average(strata.index_year, weights=strata.person_days)
    gender_dummies = pd.get_dummies(strata.gender)
    age_dummies = pd.get_dummies(strata.age_decile)
    intercept, coefficients = fit_counts(
        np.column_stack(
            [strata.index_year - central_year, gender_dummies, age_dummies]
        ),
        strata.cases.to_numpy(float),
        strata.person_days.to_numpy(float),
        _RIDGE_PENALTY,
    )
    (annual_ratio,), gender_factors, age_factors = np.split(
        np.exp(coefficients), [1, 1 + gender_dummies.shape[1]]
    )
    factors = {
        "cohort_definition_id": strata.cohort_definition_id.iloc[0],
        "central_year": central_year,
        "daily_rate": np.exp(intercept),
        "annual_ratio": annual_ratio,
        "gender_factors": dict(zip(gender_dummies.columns, gender_factors)),
        "age_factors": dict(zip(age_dummies.columns, age_factors)),
    }
    return pd.DataFrame([factors])
