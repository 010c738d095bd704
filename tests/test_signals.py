"""Tests that matching and calibration recover effects injected into synthetic data and control false positives."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.models import calibration
from cohortlens.operators import expected, vocabulary
from cohortlens.operators.exposures import get_distinct_drug_ids
from cohortlens.plans import drugs, steps
from cohortlens.sources.cdm import Cdm
from cohortlens.study import STUDY_WINDOW
from tests.support.compare import assert_results_equal


@pytest.mark.parametrize("cohort_id", [1, -7])
def test_all_outcomes_screen_matches_single_outcome_screen(spark, tangled, cohort_id):
    cdm = Cdm(spark, tangled.folder)
    rates_df = steps.compute_population_rates(cdm, cdm.cohort, STUDY_WINDOW)
    screen_df = expected.compute_observed_expected_by_outcome(
        steps.followed_users(cdm, STUDY_WINDOW.end),
        cdm.cohort,
        cdm.person,
        cdm.concept,
        rates_df,
    )
    columns = ["drug_concept_id", "observed", "expected"]
    assert_results_equal(
        screen_df.where(screen_df.outcome_cohort_id == cohort_id).select(columns),
        drugs.drug_outcome_observed_expected(
            spark, tangled.folder, cohort_id=cohort_id
        ).where("expected > 0")[columns],
    )


@pytest.fixture(scope="module")
def biased_screen(spark):
    """Return a screen with a systematic bias of about 1.5.

    Drug IDs below 20 also have a true rate ratio of 4. Outcome 2 has only three drugs.
    """
    rng, num_drugs = np.random.default_rng(0), 1000
    drug_ids = np.arange(num_drugs)
    expected_counts = np.where(drug_ids < 20, 50, rng.lognormal(2.5, 1.5, num_drugs))
    true_ratio = 1.5 * rng.lognormal(0, 0.15, num_drugs) * np.where(drug_ids < 20, 4, 1)
    columns = {
        "drug_concept_id": drug_ids,
        "outcome_cohort_id": np.where(drug_ids < num_drugs - 3, 1, 2),
        "observed": rng.poisson(expected_counts * true_ratio),
        "expected": expected_counts,
    }
    return spark.createDataFrame(pd.DataFrame(columns))


def test_calibration_estimates_bias_and_detects_injected_signals(biased_screen):
    pdf = calibration.flag_signals(
        calibration.calibrate(biased_screen), 0.05
    ).toPandas()
    sparse_pdf = pdf.query("outcome_cohort_id == 2")
    assert set(sparse_pdf.control_drugs) == {3} and pdf.converged.all()
    assert (
        sparse_pdf.observed.sum() / sparse_pdf.expected.sum()
        < sparse_pdf.null_ratio.iloc[0]
        < 1.5
    )
    pdf = pdf.query("outcome_cohort_id == 1").sort_values("calibrated_p")
    positive_controls = pdf[pdf.drug_concept_id < 20]
    negative_controls = pdf[pdf.drug_concept_id >= 20]
    assert pdf.null_ratio.iloc[0] == pytest.approx(1.5, abs=0.05)
    assert pdf.null_spread.iloc[0] == pytest.approx(0.15, abs=0.03)
    assert (negative_controls.p_value < 0.05).mean() > 0.4
    assert (negative_controls.calibrated_p < 0.05).mean() == pytest.approx(
        0.05, abs=0.02
    )
    assert positive_controls.signal.all() and negative_controls.signal.sum() <= 3

    rank_adjusted_p = pdf.calibrated_p * len(pdf) / np.arange(1, len(pdf) + 1)
    assert np.allclose(pdf.q_value, rank_adjusted_p[::-1].cummin()[::-1])


@pytest.mark.parametrize(
    ("harmless", "outcomes"),
    [(3, 1), (9, 1), (3, 100), (9, 100), (10, 100), (1000, 10)],
)
def test_false_discovery_rate_is_controlled_for_any_number_of_controls(
    spark, harmless, outcomes
):
    """All drugs have a bias of 1.5. Drug 0 has a true rate ratio of 8 for every outcome; the rest have no effect."""
    outcome_ids, drug_ids = np.divmod(
        np.arange(outcomes * (harmless + 1)), harmless + 1
    )
    observed = np.random.default_rng(harmless).poisson(
        200 * 1.5 * np.where(drug_ids == 0, 8, 1)
    )
    screen = pd.DataFrame(
        dict(
            drug_concept_id=drug_ids,
            outcome_cohort_id=outcome_ids,
            observed=observed,
            expected=200.0,
        )
    )
    pdf = calibration.flag_signals(
        calibration.calibrate(spark.createDataFrame(screen)), 0.05
    ).toPandas()
    assert (pdf.p_value < 0.01).all() and pdf.query("drug_concept_id == 0").signal.all()
    signals = pdf[pdf.signal]
    assert (signals.drug_concept_id > 0).groupby(
        signals.outcome_cohort_id
    ).mean().mean() <= 0.05


def test_uncalibrated_p_values_are_poisson_mid_p_values(spark):
    cases = [(1, 1e-4), (1, 1.0), (3, 0.2), (5, 5.0), (7, 20.0), (40, 10.0)]
    rows = [(n, 1, *case) for n, case in enumerate(cases)]
    screen_df = spark.createDataFrame(
        rows, [*calibration.PAIR_KEYS, "observed", "expected"]
    )
    for row in calibration.calibrate(screen_df).collect():
        counts = range(row.observed, 200)
        tail_pmf = [
            math.exp(n * math.log(row.expected) - row.expected - math.lgamma(n + 1))
            for n in counts
        ]
        assert row.p_value == pytest.approx(sum(tail_pmf) - tail_pmf[0] / 2, rel=0.1)


def test_null_distribution_is_fitted_on_specified_controls_only(biased_screen):
    calibrated_df = calibration.calibrate(
        biased_screen, biased_screen.where("drug_concept_id < 20")
    )
    (fitted_null,) = (
        calibrated_df.where("outcome_cohort_id = 1")
        .select("control_drugs", "null_ratio")
        .distinct()
        .collect()
    )
    assert fitted_null == (20, pytest.approx(6, rel=0.1))
    (pooled_null,) = (
        calibrated_df.where("outcome_cohort_id = 2")
        .select("control_drugs", "null_ratio")
        .distinct()
        .collect()
    )
    assert pooled_null.control_drugs == 0 and 4 < pooled_null.null_ratio < 6
