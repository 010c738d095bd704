"""Approximate analyses for exploring very large sources. Counts have a standard error of at most about 1%."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import sketches
from cohortlens.plans.steps import run_concurrently, followed_users
from cohortlens.sources.cdm import Cdm, SourceLike, get_table_path
from cohortlens.sources.storage import resolve_output_folder, write_table
from cohortlens.study import STUDY_WINDOW, StudyWindow


def approx_stratified_incidence(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate stratified incidence for every cohort using the cheapest plan. Strata without cases are omitted."""
    cdm = Cdm(spark, source)
    return sketches.stratified_incidence(
        cdm.cohort, cdm.person, cdm.periods, cdm.concept
    )


def approx_population_year_ranges(
    spark: SparkSession,
    source: SourceLike,
    *,
    window: StudyWindow = STUDY_WINDOW,
    out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct cases and observed people for every year range from persisted yearly sketches.

    The ``cohort_sketches`` and ``population_sketches`` tables take a few kilobytes per row and
    can serve later range queries without reading patient-level data.
    """
    cdm = Cdm(spark, source)
    output_folder = resolve_output_folder(spark, out_dir)
    sketch_tables = {
        "cohort_sketches": sketches.build_cohort_sketches(cdm.cohort, window),
        "population_sketches": sketches.build_population_sketches(cdm.periods, window),
    }
    written_tables = run_concurrently(
        spark,
        lambda name: write_table(
            sketch_tables[name], get_table_path(output_folder, name)
        ),
        sketch_tables,
    )
    return sketches.estimate_year_range_counts(*written_tables, window)


def approx_time_to_onset(
    spark: SparkSession, source: SourceLike, *, study_end: date = STUDY_WINDOW.end
) -> DataFrame:
    """Estimate the distribution of days from drug initiation to outcome onset for every drug-outcome pair."""
    cdm = Cdm(spark, source)
    return sketches.summarize_time_to_onset(followed_users(cdm, study_end), cdm.cohort)


def approx_drug_cohort_overlap(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate study feasibility counts: how many people ever used each drug and were ever in each cohort."""
    cdm = Cdm(spark, source)
    return sketches.estimate_drug_cohort_overlap(cdm.eras, cdm.cohort)
