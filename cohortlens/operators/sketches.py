"""Approximate aggregations using mergeable sketches, whose size does not grow with the number of people."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.rates import proportion
from cohortlens.operators import strata
from cohortlens.operators.cohorts import build_cohort_year_grid, get_episode_years
from cohortlens.operators.exposures import filter_mapped_eras
from cohortlens.operators.observation import to_year_ranges
from cohortlens.operators.risk import affected_users, follow_to_outcome
from cohortlens.sources.storage import checkpoint
from cohortlens.study import StudyWindow

# 2^13 registers or hashes per sketch give a standard error of about 1.1%.
_HLL_SKETCH_EXPR = "hll_sketch_agg(person_id, 13)"
_THETA_SKETCH_EXPR = "theta_sketch_agg(person_id, 13)"
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Approximate number of sketches per side of an overlap grid tile, which keeps a tile to a few megabytes.
_SKETCHES_PER_TILE = 64
# Use more partitions than tiles so that two tiles rarely hash to the same task.
_PARTITIONS_PER_TILE = 3


def stratified_incidence(
    cohort: DataFrame, person: DataFrame, periods: DataFrame, concept: DataFrame
) -> DataFrame:
    """Compute incidence for every cohort and stratum with cases, from a compact per-person summary of years.

    Episodes and periods are reduced to sets of years before their only shuffle, and ``person`` is joined
    once. The rows are then deduplicated per person, so exact counts are cheaper than sketches.
    """
    person_summaries = (
        get_episode_years(cohort.filter("cohort_start_date IS NOT NULL"))
        .selectExpr("person_id", "struct(cohort_definition_id, index_year) AS episode")
        .unionByName(
            to_year_ranges(periods).selectExpr(
                "person_id", "struct(starts, ends) AS period"
            ),
            True,
        )
        .groupBy("person_id")
        .agg(
            *alias_columns(
                episodes="collect_set(episode)", periods="collect_set(period)"
            )
        )
    )
    observed_years_expr = "filter(years, year -> exists(periods, period -> year BETWEEN period.starts AND period.ends))"
    # Represent the denominator population as a cohort with a null id.
    population_expr = f"transform({observed_years_expr}, year -> struct(bigint(NULL) AS cohort_definition_id, year AS index_year))"
    person_years = (
        strata.with_demographics(person_summaries, person)
        .withColumn("years", strata.get_reported_years(periods))
        .selectExpr(
            "gender_concept_id",
            "year_of_birth",
            f"inline(episodes || {population_expr})",
        )
    )
    total_count = F.expr(
        "max(if(cohort_definition_id IS NULL, person_count, NULL))"
    ).over(Window.partitionBy(strata.STRATUM_COLUMNS))
    return (
        strata.aggregate_by_stratum(
            person_years, concept, ["cohort_definition_id"], person_count="count(*)"
        )
        .withColumn("total_count", total_count)
        .filter(
            f"cohort_definition_id IS NOT NULL AND total_count IS NOT NULL AND {strata.IS_KNOWN_STRATUM}"
        )
        .withColumn("incidence", proportion("person_count", "total_count"))
    )


def build_population_sketches(periods: DataFrame, window: StudyWindow) -> DataFrame:
    """Build an HLL ``sketch`` of the people observed in each year of the study window."""
    return (
        strata.explode_years(to_year_ranges(periods), window.years())
        .groupBy("index_year")
        .agg(*alias_columns(sketch=_HLL_SKETCH_EXPR))
    )


def build_cohort_sketches(cohort: DataFrame, window: StudyWindow) -> DataFrame:
    """Build an HLL ``sketch`` of the people who start an episode, per cohort and study year; null if there are none."""
    sketches = (
        get_episode_years(cohort)
        .filter(f"index_year BETWEEN {window.start.year} AND {window.end.year}")
        .groupBy("cohort_definition_id", "index_year")
        .agg(*alias_columns(sketch=_HLL_SKETCH_EXPR))
    )
    return build_cohort_year_grid(cohort, window.years()).join(
        sketches, ["cohort_definition_id", "index_year"], "left"
    )


def estimate_year_range_counts(
    cohort_sketches: DataFrame, population_sketches: DataFrame, window: StudyWindow
) -> DataFrame:
    """Estimate distinct cases and observed people for every range of study years by merging the yearly sketches."""

    def estimate_by_range(
        sketches: DataFrame, keys: Sequence[str], output_column: str
    ) -> DataFrame:
        return (
            sketches.selectExpr(
                "*", f"explode(sequence({window.start.year}, index_year)) AS year_start"
            )
            .selectExpr(
                "*", f"explode(sequence(index_year, {window.end.year})) AS year_end"
            )
            .groupBy(*keys, "year_start", "year_end")
            .agg(
                *alias_columns(
                    **{output_column: "hll_sketch_estimate(hll_union_agg(sketch))"}
                )
            )
        )

    return (
        estimate_by_range(cohort_sketches, ["cohort_definition_id"], "person_count")
        .join(
            estimate_by_range(population_sketches, [], "total_count"),
            ["year_start", "year_end"],
            "left",
        )
        .fillna(0, "total_count")
        .select(
            "cohort_definition_id",
            "year_start",
            "year_end",
            "person_count",
            "total_count",
        )
    )


def summarize_time_to_onset(
    users: DataFrame, cohort: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Summarize days from index to each outcome with an exact count, min and max, and approximate percentiles."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        follow_to_outcome(affected_users(users, cohort))
        .groupBy("drug_concept_id", "outcome_cohort_id")
        .agg(
            *alias_columns(
                cases="count(*)",
                min_days="min(itt_days)",
                quantiles=f"percentile_approx(itt_days, array({probabilities}), {_QUANTILE_ACCURACY})",
                max_days="max(itt_days)",
            )
        )
        .selectExpr(
            "drug_concept_id",
            "outcome_cohort_id",
            "cases",
            "min_days",
            *(
                f"quantiles[{i}] AS p{percentile:d}_days"
                for i, percentile in enumerate(percentiles)
            ),
            "max_days",
        )
    )


def estimate_drug_cohort_overlap(eras: DataFrame, cohort: DataFrame) -> DataFrame:
    """Estimate the people in each drug group, each cohort and both, using one theta sketch per drug and per cohort.

    Patient rows are scanned once and never joined. The result has a row for every drug and cohort pair.
    This cross join is computed in tiles of bounded size, whose number grows with the drug and cohort counts.
    """

    def build_banded_sketches(
        rows: DataFrame, key: str, prefix: str
    ) -> tuple[DataFrame, int]:
        sketches = checkpoint(
            rows.groupBy(key).agg(*alias_columns(sketch=_THETA_SKETCH_EXPR))
        )
        num_bands = sketches.count() // _SKETCHES_PER_TILE + 1
        columns = {
            "sketch": "sketch",
            "people": "theta_sketch_estimate(sketch)",
            "band": f"pmod(hash({key}), {num_bands})",
        }
        return (
            sketches.selectExpr(
                key, *(f"{expr} AS {prefix}_{name}" for name, expr in columns.items())
            ),
            num_bands,
        )

    drug_sketches, num_drug_bands = build_banded_sketches(
        filter_mapped_eras(eras), "drug_concept_id", "drug"
    )
    cohort_sketches, num_cohort_bands = build_banded_sketches(
        get_episode_years(cohort), "cohort_definition_id", "cohort"
    )
    tile_keys = ["drug_band", "cohort_band"]
    num_partitions = _PARTITIONS_PER_TILE * num_drug_bands * num_cohort_bands
    drug_sketches = drug_sketches.selectExpr(
        "*", f"explode(sequence(0, {num_cohort_bands - 1})) AS cohort_band"
    )
    cohort_sketches = cohort_sketches.selectExpr(
        "*", f"explode(sequence(0, {num_drug_bands - 1})) AS drug_band"
    )
    intersection_expr = (
        "theta_sketch_estimate(theta_intersection(drug_sketch, cohort_sketch))"
    )
    # Force a sort-merge join: the planner cannot estimate sketch sizes and must not broadcast them.
    return (
        drug_sketches.repartition(num_partitions, *tile_keys)
        .join(
            cohort_sketches.repartition(num_partitions, *tile_keys).hint("merge"),
            tile_keys,
        )
        .selectExpr(
            "drug_concept_id",
            "cohort_definition_id",
            "drug_people",
            "cohort_people",
            f"least({intersection_expr}, drug_people, cohort_people) AS people_both",
        )
    )
