"""Forecasts of each cohort's monthly incidence from its trend and seasonality."""

import calendar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.dates import month_index
from cohortlens.models.glm import fit_counts

_FORECAST_SCHEMA = "cohort_definition_id bigint, month_start date, actual_per_1000 double, forecast_per_1000 double"

# A month's weight halves every three years, so that the fitted level tracks a nonlinear trend.
_HALF_LIFE_MONTHS = 36
# Trends flatten as the susceptible population is depleted, so only this fraction of the trend is extrapolated.
_TREND_DAMPING = 0.5
# Log-scale prior standard deviations of the annual trend and of the annual and semiannual
# harmonics. A sparse cohort shrinks to a flat line; in a large one the data dominates the priors.
_TREND_PRIOR_SD = 0.04
_SEASONAL_PRIOR_SDS = (0.15, 0.04)


def forecast_year(monthly: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` using only data from before that year, and return it alongside the actuals.

    ``monthly`` comes from :func:`cohortlens.operators.occurrence.monthly_incidence`.
    """
    return (
        monthly.select(
            "*", *alias_columns(months_ahead=month_index("month_start") - 12 * year)
        )
        .where("months_ahead < 12")
        .groupBy("cohort_definition_id")
        .applyInPandas(_forecast_cohort, _FORECAST_SCHEMA)
    )


def _forecast_cohort(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("months_ahead")
    past = series[series.months_ahead < 0]
    future = series[series.months_ahead >= 0]
    forecast = np.zeros(len(future))
    if past.person_count.any():
        recency_weights = 0.5 ** (-past.months_ahead.to_numpy() / _HALF_LIFE_MONTHS)
        exposure = past.total_count.to_numpy() * _days_in_month(past)
        intercept, coefficients = fit_counts(
            _build_design_matrix(past),
            recency_weights * past.person_count.to_numpy(),
            recency_weights * exposure,
            penalty=1.0,
        )
        forecast = 1000 * np.minimum(
            _days_in_month(future)
            * np.exp(intercept + _build_design_matrix(future) @ coefficients),
            1.0,
        )
    return future[["cohort_definition_id", "month_start"]].assign(
        actual_per_1000=future.incidence_per_1000, forecast_per_1000=forecast
    )


def _days_in_month(months: pd.DataFrame) -> np.ndarray:
    return np.array(
        [
            calendar.monthrange(start.year, start.month)[1]
            for start in months.month_start
        ]
    )


def _build_design_matrix(months: pd.DataFrame) -> np.ndarray:
    """Build the trend and Fourier terms, each scaled by its prior standard deviation so they can share one penalty."""
    years = months.months_ahead.to_numpy() / 12
    fourier_terms = [
        prior_sd * trig_fn(2 * np.pi * harmonic * years)
        for harmonic, prior_sd in enumerate(_SEASONAL_PRIOR_SDS, start=1)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack(
        [
            _TREND_PRIOR_SD * np.where(years > 0, _TREND_DAMPING * years, years),
            *fourier_terms,
        ]
    )
