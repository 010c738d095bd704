"""Empirical Bayes shrinkage of observed-to-expected ratios under a gamma-Poisson model."""

from typing import NamedTuple

import numpy as np
from numpy.polynomial import Chebyshev, chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.special import log_gamma

# Search bounds for the shape and rate of the prior.
PRIOR_BOUNDS = (1e-3, 1e4)
# With this many Chebyshev points, interpolation is as accurate as the sums themselves.
_NUM_POINTS = 96
_GRID_SIZE = 129
_REFINEMENT_STEPS = 5


class GammaPrior(NamedTuple):
    """Parameters of the gamma prior on the true ratios."""

    shape: float
    rate: float


def fit_gamma_prior(counts: DataFrame) -> GammaPrior:
    """Fit the prior by maximizing the negative binomial likelihood of ``observed`` given a positive ``expected``.

    Up to a constant, the log-likelihood is ``A(shape) - shape * B(rate) - C(rate)``, where A, B and C
    are sums over the rows and each is a smooth function of one argument. A single aggregation evaluates
    all three at Chebyshev points, and the search runs on their interpolants without rescanning the data.
    """
    low, high = np.log(PRIOR_BOUNDS)
    points = np.exp(low + (high - low) * (chebyshev.chebpts2(_NUM_POINTS) + 1) / 2)
    point_sums = np.array(
        counts.selectExpr(
            "*",
            f"explode(array({', '.join(f'{point}D' for point in points)})) AS point",
        )
        .groupBy("point")
        .agg(
            *alias_columns(
                a=F.sum(log_gamma("observed + point") - log_gamma("point")),
                b="sum(log1p(expected / point))",
                c="sum(observed * log1p(point / expected))",
            )
        )
        .collect()
    )
    if len(point_sums) == 0:
        return GammaPrior(1.0, 1.0)
    a, b, c = (
        Chebyshev.fit(np.log(point_sums[:, 0]), point_sums[:, i], _NUM_POINTS - 1)
        for i in (1, 2, 3)
    )

    def find_best_log_rate(log_shapes: np.ndarray) -> np.ndarray:
        shapes = np.exp(log_shapes)
        return _grid_search_argmax(
            lambda log_rates: -shapes * b(log_rates) - c(log_rates),
            np.full_like(shapes, low),
            high,
        )

    def profile_log_likelihood(log_shapes: np.ndarray) -> np.ndarray:
        log_rates = find_best_log_rate(log_shapes)
        return a(log_shapes) - np.exp(log_shapes) * b(log_rates) - c(log_rates)

    log_shape = _grid_search_argmax(profile_log_likelihood, np.array(low), high)
    return GammaPrior(
        *np.clip(
            np.exp([log_shape, find_best_log_rate(log_shape)]), *PRIOR_BOUNDS
        ).tolist()
    )


def shrink_ratios(counts: DataFrame, prior: GammaPrior) -> DataFrame:
    """Add the prior parameters and the posterior mean ratio, which shrinks most when the expected count is small."""
    return counts.withColumns(
        {"prior_shape": lit(prior.shape), "prior_rate": lit(prior.rate)}
    ).selectExpr(
        "*", "(observed + prior_shape) / (expected + prior_rate) AS shrunken_ratio"
    )


def _grid_search_argmax(
    objective, low: np.ndarray, high: np.ndarray | float
) -> np.ndarray:
    """Find the argmax of ``objective`` by iterative grid refinement, vectorized over the elements of ``low``."""
    for _ in range(_REFINEMENT_STEPS):
        step = (high - low) / (_GRID_SIZE - 1)
        best = low + step * objective(np.linspace(low, high, _GRID_SIZE)).argmax(axis=0)
        low = np.maximum(best - step, low)
        high = np.minimum(best + step, high)
    return best
