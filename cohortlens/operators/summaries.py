"""Summary statistics derived from a stratified incidence table. Inputs have one row per stratum, not per person."""

from pyspark.sql import DataFrame

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.rates import Z_95
from cohortlens.operators.strata import COHORT_STRATUM_COLUMNS, IS_KNOWN_STRATUM

_SERIES_KEYS = ["cohort_definition_id", "gender", "age_decile"]
_SERIES_WINDOW = f"OVER (PARTITION BY {', '.join(_SERIES_KEYS)})"


def build_trellis_data(stratified: DataFrame) -> DataFrame:
    """Build one cohort's trellis chart data: a panel per age band, a line per gender, and shared axis limits."""
    points = stratified.filter("age_decile IS NOT NULL").selectExpr(
        "age_decile",
        "gender",
        "index_year",
        "1000 * coalesce(incidence, 0D) AS incidence_per_1000",
    )
    layout = points.selectExpr(
        """struct(sort_array(collect_set(age_decile)) AS panels, min(index_year) AS year_min,
                  max(index_year) AS year_max, max(incidence_per_1000) AS incidence_max)"""
    )
    return points.withColumn("layout", layout.scalar()).selectExpr(
        "int(array_position(layout.panels, age_decile)) AS panel_index",
        *points.columns,
        "layout.year_min",
        "layout.year_max",
        "layout.incidence_max",
    )


def suppress_small_counts(stratified: DataFrame, min_cell_count: int) -> DataFrame:
    """Suppress nonzero counts below ``min_cell_count``, along with any values that would disclose them."""
    is_small_total = f"total_count < {min_cell_count:d}"
    return (
        _filter_known_strata(stratified)
        .selectExpr(
            "*",
            f"{is_small_total} OR person_count BETWEEN 1 AND {min_cell_count - 1} AS suppressed",
        )
        .selectExpr(
            *COHORT_STRATUM_COLUMNS,
            "if(suppressed, NULL, person_count) AS person_count",
            f"if({is_small_total}, NULL, total_count) AS total_count",
            "if(suppressed, NULL, person_count / total_count) AS incidence",
            "suppressed",
        )
    )


def standardize_incidence(stratified: DataFrame) -> DataFrame:
    """Directly standardize each cohort's yearly incidence to the age and gender distribution of all years combined."""
    return (
        _filter_known_strata(stratified)
        .selectExpr("*", f"double(sum(total_count) {_SERIES_WINDOW}) AS standard_size")
        .groupBy("cohort_definition_id", "index_year")
        .agg(
            *alias_columns(
                cases="sum(person_count)",
                population="sum(total_count)",
                crude_per_1000="1000D * sum(person_count) / sum(total_count)",
                standardized_per_1000="1000 * sum(standard_size * person_count / total_count) / sum(standard_size)",
                standard_error="1000 * sqrt(sum(pow(standard_size / total_count, 2) * person_count))"
                " / sum(standard_size)",
            )
        )
    )


def fit_yearly_trend(stratified: DataFrame, min_years: int = 3) -> DataFrame:
    """Estimate the average annual incidence ratio per cohort, gender and age band, with a 95% confidence interval.

    The ratio is the exponentiated slope of a least squares regression of log incidence on year,
    weighted by case count. Only years with cases are used.
    """
    mean_year = f"sum(person_count * index_year) {_SERIES_WINDOW} / sum(person_count) {_SERIES_WINDOW}"
    return (
        stratified.filter("person_count IS NOT NULL")
        .selectExpr("*", f"index_year - {mean_year} AS from_mean")
        .groupBy(*_SERIES_KEYS)
        .agg(
            *alias_columns(
                year_count="count(*)",
                cases="sum(person_count)",
                spread="sum(person_count * from_mean * from_mean)",
                rise="sum(person_count * from_mean * ln(incidence))",
            )
        )
        .filter(f"year_count >= {max(min_years, 2):d}")
        .selectExpr(
            *_SERIES_KEYS,
            "year_count",
            "cases",
            "exp(rise / spread) AS annual_ratio",
            f"exp(rise / spread - {Z_95}D / sqrt(spread)) AS ci_low",
            f"exp(rise / spread + {Z_95}D / sqrt(spread)) AS ci_high",
        )
    )


def _filter_known_strata(stratified: DataFrame) -> DataFrame:
    return stratified.filter(IS_KNOWN_STRATUM).fillna(0, "person_count")
