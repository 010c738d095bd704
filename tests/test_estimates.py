"""Tests that models fitted on aggregates match slower reference implementations fitted on row-level data."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.functions.special import log_gamma
from cohortlens.models import forecast, shrinkage
from cohortlens.models.rate_ratios import solve_rate_ratios
from tests.support.compare import assert_rows_equal, assert_results_equal


@pytest.fixture(params=["tangled", "tiny"])
def source(request):
    return request.getfixturevalue(request.param)


def solve_score_equation(
    terms: list[tuple[int, int, int]], exposed_events: int
) -> float | None:
    """Solve the score equation by bisection over (events, exposed, unexposed) terms.

    Return None if it has no finite positive root.
    """
    events, exposed, unexposed = np.array(terms, float).reshape(-1, 3).T
    if not events[unexposed == 0].sum() < exposed_events < events[exposed > 0].sum():
        return None
    low, high = 1e-20, 1e20
    for _ in range(70):
        ratio = math.sqrt(low * high)
        too_low = (
            events * ratio * exposed / (ratio * exposed + unexposed)
        ).sum() < exposed_events
        low, high = (ratio, high) if too_low else (low, ratio)
    return ratio


def ordinal_day_range(start_date, end_date) -> range:
    return range(start_date.toordinal(), end_date.toordinal() + 1)


def test_binned_solver_is_exact_for_extreme_odds(spark):
    rng = np.random.default_rng(0)
    person_time = np.exp(rng.uniform(0, 20, (3000, 2))).astype(int)
    terms = pd.DataFrame(person_time, columns=["exposed", "unexposed"]).assign(
        drug_concept_id=np.arange(3000) % 3, events=5
    )
    terms["exposed_events"] = np.r_[[1, 2, 4], np.tile([0, 2, 5], 999)]
    expected = [
        (
            drug_id,
            solve_score_equation(
                group[["events", "exposed", "unexposed"]].values,
                group.exposed_events.sum(),
            ),
        )
        for drug_id, group in terms.groupby("drug_concept_id")
    ]
    assert_rows_equal(
        solve_rate_ratios(spark.createDataFrame(terms)).select(
            "drug_concept_id", "ratio"
        ),
        expected,
    )


def test_log_gamma(spark):
    values = [1e-3, 0.5, 1.0, 2.0, 7.25, 1e4, 1e9]
    result = (
        spark.createDataFrame([(value,) for value in values], "x double")
        .select(log_gamma("x"))
        .collect()
    )
    assert [row[0] for row in result] == pytest.approx(
        [math.lgamma(value) for value in values], rel=1e-12, abs=1e-9
    )


def assert_optimal_prior(counts: pd.DataFrame, shape: float, rate: float):
    observed = counts.observed.to_numpy(float)
    expected = counts.expected.to_numpy()

    def log_likelihood(shape, rate):
        log_gamma_sum = sum(
            math.lgamma(count + shape) - math.lgamma(shape) for count in observed
        )
        return (
            log_gamma_sum
            + (
                shape * np.log(rate) - (observed + shape) * np.log(expected + rate)
            ).sum()
        )

    def find_optimal_rate(shape):
        low, high = shrinkage.PRIOR_BOUNDS
        for _ in range(50):
            rate = math.sqrt(low * high)
            is_increasing = (
                shape / rate - (observed + shape) / (expected + rate)
            ).sum() > 0
            low, high = (rate, high) if is_increasing else (low, rate)
        return rate

    grid_max = max(
        log_likelihood(value, find_optimal_rate(value))
        for value in np.geomspace(*shrinkage.PRIOR_BOUNDS, 700)
    )
    assert log_likelihood(shape, rate) > grid_max - 0.001
    assert 1e-3 <= min(shape, rate) and max(shape, rate) <= 1e4


@pytest.mark.parametrize(
    ("shape", "mean", "scale"),
    [(4, 1.5, 5), (1e9, 2, 1e5), (1e9, 0.3, 20), (0.05, 1, 0.01), (1, 0, 3)],
)
def test_gamma_prior_maximizes_likelihood_including_at_bounds(
    spark, shape, mean, scale
):
    rng = np.random.default_rng(1)
    expected = scale * rng.lognormal(0, 1.5, 300)
    observed = rng.poisson(expected * rng.gamma(shape, mean / shape, 300))
    counts = pd.DataFrame({"observed": observed, "expected": expected})
    assert_optimal_prior(
        counts, *shrinkage.fit_gamma_prior(spark.createDataFrame(counts))
    )


def test_forecast_has_no_leakage_from_target_year(spark, tangled):
    monthly_df = spark.createDataFrame(tangled.defined("monthly_incidence"))
    outbreak_df = monthly_df.selectExpr(
        "* EXCEPT (person_count)",
        "if(year(month_start) >= 2015, 9, person_count) AS person_count",
    )
    forecast_df = forecast.forecast_year(monthly_df, 2015)
    assert_results_equal(forecast.forecast_year(outbreak_df, 2015), forecast_df)
    by_cohort = forecast_df.toPandas().groupby("cohort_definition_id").forecast_per_1000
    assert (
        by_cohort.max()[9] == 0 and 0 < by_cohort.min()[1] <= by_cohort.max()[1] <= 1000
    )
