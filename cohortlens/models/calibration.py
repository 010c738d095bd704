"""Empirical calibration of an observed-to-expected screen, with false discovery rate control.

People who start drugs are sicker than the general population, so even harmless drugs show ratios above 1,
by an amount that varies between drugs. This systematic error is estimated for each outcome from negative
controls (drugs presumed unrelated to it), and every drug is tested against that empirical null instead of 1.

Case counts for a negative control are negative binomial: Poisson with a gamma-distributed ratio.
Every control is used, however low its expected count. Each outcome's null is shrunk toward the pooled
null of all outcomes, and its posterior uncertainty is propagated to the test. The method therefore handles
any number of controls: with few the test is conservative, and with none it falls back to the pooled null.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cume_dist, desc, lit

PAIR_KEYS = ["drug_concept_id", "outcome_cohort_id"]

_CALIBRATED_SCHEMA = """drug_concept_id bigint, outcome_cohort_id bigint, observed bigint, expected double, ratio double,
                 p_value double, control_drugs int, null_ratio double, null_spread double,
                 calibrated_ratio double, calibrated_p double, converged boolean"""
# Candidate values for sigma, the relative standard deviation of the ratio, as a column vector.
_SIGMA_GRID = np.geomspace(0.01, 3.0, 48)[:, None]
# Assumed between-outcome variance of the null's log ratio and log sigma.
_BETWEEN_OUTCOME_VARIANCE = np.array([0.4, 0.5]) ** 2
# The fraction of negative controls that are true effects, and their mean ratio as a multiple of the typical one.
_WRONG_SHARE, _WRONG_RATIO = 0.02, 3.0
_MOST_STEPS, _TOLERANCE = 1_000, 1e-5
_POISSON_SHAPE = 1e12

_log_gamma = np.vectorize(math.lgamma, otypes=[float])
_erfc = np.vectorize(math.erfc, otypes=[float])


class _NullPrior(NamedTuple):
    """Normal distributions for a null's log ratio and log sigma, in that order."""

    means: np.ndarray
    variances: np.ndarray


class _NullPosterior(NamedTuple):
    """The posterior weight of each ``_SIGMA_GRID`` value, with the conditional mean and variance of the log ratio."""

    weights: np.ndarray
    levels: np.ndarray
    variances: np.ndarray
    converged: bool

    def belief(self) -> _NullPrior:
        log_params = np.hstack([self.levels, np.log(_SIGMA_GRID)])
        means = (self.weights * log_params).sum(axis=0)
        conditional_variances = np.hstack([self.variances, np.zeros_like(_SIGMA_GRID)])
        return _NullPrior(
            means,
            (self.weights * ((log_params - means) ** 2 + conditional_variances)).sum(
                axis=0
            ),
        )


_VAGUE_PRIOR = _NullPrior(np.log([1.0, 0.2]), np.ones(2))


def calibrate(screen: DataFrame, controls: DataFrame | None = None) -> DataFrame:
    """Add raw and calibrated one-sided mid-p-values for harm, given ``observed`` and ``expected`` per ``PAIR_KEYS``.

    ``controls`` lists the negative control pairs. By default all pairs are used, since most pairs in a screen are
    unrelated; either way the model tolerates a few true effects among them. ``null_ratio`` is the ratio of
    an average unrelated drug and ``null_spread`` its relative standard deviation. ``screen`` is read twice.
    """
    if controls is None:
        flagged = screen.withColumn("is_control", lit(True))
    else:
        control_pairs = (
            controls.select(PAIR_KEYS).distinct().withColumn("is_control", lit(True))
        )
        flagged = screen.join(control_pairs, PAIR_KEYS, "left").fillna(
            False, "is_control"
        )
    pooled_prior = _estimate_pooled_prior(flagged.where("is_control"))
    return flagged.groupBy("outcome_cohort_id").applyInPandas(
        lambda pairs: _compute_drug_p_values(pairs, pooled_prior), _CALIBRATED_SCHEMA
    )


def flag_signals(calibrated: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add the per-outcome Benjamini-Hochberg ``q_value``, and ``signal`` if it is at most ``false_discovery_rate``."""
    outcome_window = Window.partitionBy("outcome_cohort_id")
    adjusted_p = col("calibrated_p") / cume_dist().over(
        outcome_window.orderBy("calibrated_p")
    )
    return (
        calibrated.withColumn("q_value", adjusted_p)
        .withColumn(
            "q_value",
            F.min("q_value").over(outcome_window.orderBy(desc("calibrated_p"))),
        )
        .withColumn("signal", col("q_value") <= false_discovery_rate)
    )


def _estimate_pooled_prior(controls: DataFrame) -> _NullPrior:
    """Estimate the prior for an outcome's null as the precision-weighted average of the per-outcome fits."""

    def summarize_outcome(pairs: pd.DataFrame) -> pd.DataFrame:
        means, variances = _fit_null(pairs, _VAGUE_PRIOR).belief()
        precision = 1 / (variances + _BETWEEN_OUTCOME_VARIANCE)
        return pd.DataFrame(
            {"part": [0, 1], "precision": precision, "weighted": precision * means}
        )

    per_outcome = controls.groupBy("outcome_cohort_id").applyInPandas(
        summarize_outcome, "part int, precision double, weighted double"
    )
    precision = 1 / _VAGUE_PRIOR.variances
    weighted_means = _VAGUE_PRIOR.means / _VAGUE_PRIOR.variances
    for param_index, precision_sum, weighted_sum in (
        per_outcome.groupBy("part").sum("precision", "weighted").collect()
    ):
        precision[param_index] += precision_sum
        weighted_means[param_index] += weighted_sum
    return _NullPrior(
        weighted_means / precision, 1 / precision + _BETWEEN_OUTCOME_VARIANCE
    )


def _compute_drug_p_values(pairs: pd.DataFrame, prior: _NullPrior) -> pd.DataFrame:
    """Compute raw and calibrated p-values for a single outcome. ``pairs`` has one row per drug."""
    observed = pairs.observed.to_numpy(float)
    expected = pairs.expected.to_numpy()
    posterior = _fit_null(pairs[pairs.is_control], prior)
    null_ratio, null_spread = np.exp(posterior.belief().means)
    # Uncertainty in the log ratio acts as additional between-drug dispersion.
    shapes = 1 / ((1 + _SIGMA_GRID**2) * np.exp(posterior.variances) - 1)
    tail_probs = _upper_tail_mid_p(
        observed, expected * np.exp(posterior.levels + posterior.variances / 2), shapes
    )
    return pairs.drop(columns="is_control").assign(
        ratio=observed / expected,
        p_value=_upper_tail_mid_p(observed, expected, _POISSON_SHAPE),
        control_drugs=pairs.is_control.sum(),
        null_ratio=null_ratio,
        null_spread=null_spread,
        calibrated_ratio=observed / expected / null_ratio,
        calibrated_p=np.minimum((posterior.weights * tail_probs).sum(axis=0), 1.0),
        converged=posterior.converged,
    )


def _fit_null(controls: pd.DataFrame, prior: _NullPrior) -> _NullPosterior:
    """Fit the MAP log ratio for each sigma by expectation-maximization, weighting each fit by Laplace approximation."""
    observed = controls.observed.to_numpy(float)
    expected = controls.expected.to_numpy()
    (log_ratio_mean, log_sigma_mean), (log_ratio_variance, log_sigma_variance) = prior
    # Initialize at a median so that true effects do not mask each other.
    raw_log_ratios = np.append(
        np.log((observed + 0.5) / (expected + 0.5)), log_ratio_mean
    )
    initial_log_ratio = _weighted_median(
        raw_log_ratios, np.append(expected / (expected + 5), 0.1)
    )
    effect_log_prob = math.log(_WRONG_SHARE) + _neg_binomial_log_kernel(
        observed, expected * _WRONG_RATIO * math.exp(initial_log_ratio), 1.0
    )
    shapes = _SIGMA_GRID**-2
    log_ratios = np.full_like(_SIGMA_GRID, initial_log_ratio)
    log_constant = (
        math.log1p(-_WRONG_SHARE)
        + _log_gamma(observed + shapes)
        - _log_gamma(shapes)
        - _log_gamma(observed + 1)
    )
    for _ in range(_MOST_STEPS):
        means = expected * np.exp(log_ratios)
        control_log_prob = log_constant + _neg_binomial_log_kernel(
            observed, means, shapes
        )
        mixture_log_prob = np.logaddexp(control_log_prob, effect_log_prob)
        residual_weights = (
            np.exp(control_log_prob - mixture_log_prob) * shapes / (shapes + means)
        )
        gradient = (residual_weights * (observed - means)).sum(
            axis=1, keepdims=True
        ) - (log_ratios - log_ratio_mean) / log_ratio_variance
        curvature = (
            residual_weights * means * (shapes + observed) / (shapes + means)
        ).sum(axis=1, keepdims=True) + 1 / log_ratio_variance
        if converged := bool(np.abs(gradient / curvature).max() < _TOLERANCE):
            break
        log_ratios = log_ratios + np.clip(gradient / curvature, -0.5, 0.5)
    prior_penalty = (log_ratios - log_ratio_mean) ** 2 / log_ratio_variance + (
        np.log(_SIGMA_GRID) - log_sigma_mean
    ) ** 2 / log_sigma_variance
    log_weights = (
        mixture_log_prob.sum(axis=1, keepdims=True)
        - (prior_penalty + np.log(curvature)) / 2
    )
    weights = np.exp(log_weights - log_weights.max())
    return _NullPosterior(weights / weights.sum(), log_ratios, 1 / curvature, converged)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return float(
        values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
    )


def _neg_binomial_log_kernel(
    count: np.ndarray, mean: np.ndarray, shape: np.ndarray | float
) -> np.ndarray:
    """Return the negative binomial log PMF without its binomial coefficient, which is 1 when ``shape`` is 1."""
    return count * np.log(mean / (shape + mean)) - shape * np.log1p(mean / shape)


def _upper_tail_mid_p(
    count: np.ndarray, mean: np.ndarray, shape: np.ndarray | float
) -> np.ndarray:
    """Return the negative binomial mid-p-value ``P(X > count) + P(X = count) / 2``, or 1 for a count of 0.

    Uses the Barndorff-Nielsen saddlepoint approximation, which keeps its relative accuracy far into the tail.
    """
    cases = np.maximum(count, 1)
    dispersion_term = np.log1p((cases - mean) / (shape + mean))
    saddlepoint = np.log(cases / mean) - dispersion_term
    signed_root = np.sign(saddlepoint) * np.sqrt(
        2 * np.maximum(cases * saddlepoint - shape * dispersion_term, 0)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (
            np.log(
                2
                * np.tanh(saddlepoint / 2)
                * np.sqrt(cases * (1 + cases / shape))
                / signed_root
            )
            / signed_root
        )
    skewness = (1 + 2 * cases / shape) / np.sqrt(cases * (1 + cases / shape))
    z_score = signed_root + np.where(
        np.abs(signed_root) < 1e-3, skewness / 6, correction
    )
    return np.where(count > 0, _erfc(z_score / math.sqrt(2)) / 2, 1.0)
