"""Single-cohort CSV report: stratified incidence, the overall incidence rate and the drug-outcome summary.

The cohort table's name and location, and the source name, are taken from ``source``; see
:class:`cohortlens.Source`. If no source name is set, ``cdm_source`` must have exactly one row.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.operators import followup, incidence, summaries
from cohortlens.operators.cohorts import select_cohort
from cohortlens.operators.strata import STRATUM_COLUMNS
from cohortlens.plans.steps import run_concurrently, compute_drug_totals
from cohortlens.sources.cdm import Cdm, SourceLike
from cohortlens.sources.csv import describe_csv, build_result_name, write_csv
from cohortlens.sources.storage import checkpoint, resolve_output_folder
from cohortlens.study import ALL_YEARS, DEFAULT_COHORT_ID, YearRange

# The drug-outcome summary is also written under this name, for tools that expect a fixed file name.
SUMMARY_COPY_NAME = "drug_outcome_summary.csv"
# Maps each result kind to the column that is summed to verify its output file.
_MEASURE_COLUMNS = {
    "stratified": "incidence",
    "aggregated": "incidence_per_100k_years",
    "drug_outcome_summary": "ir_itt_1000pp",
}


def stratified_incidence(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    year_start: int | None = None,
    year_end: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the proportion of observed people who enter a cohort, by calendar year, gender and ten-year age band.

    Only years in which at least one observation period starts are reported. Strata without cases have a
    null count and incidence, written as 0 in ``<cohort id>_<source name>_stratified.csv``.
    """
    return _CohortReport(
        spark, source, cohort_id, out_dir, YearRange(year_start, year_end)
    ).stratified()


def overall_incidence_rate(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    year_start: int | None = None,
    year_end: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute a cohort's distinct members per 100,000 observed person-years, labelled with the source name.

    Each observation period contributes only completed years, and periods that cross a year bound are excluded
    entirely. The single result row is written to ``<cohort id>_<source name>_aggregated.csv``.
    """
    return _CohortReport(
        spark, source, cohort_id, out_dir, YearRange(year_start, year_end)
    ).aggregated()


def drug_outcome_summary(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute per-protocol and intention-to-treat incidence of an outcome cohort among each drug's new users.

    ``pt_*`` columns are person-years, ``ip_*`` cases per 1,000 people and ``ir_*`` cases per 1,000
    person-years. The result is written to both ``<cohort id>_<source name>_drug_outcome_summary.csv``
    and ``drug_outcome_summary.csv``.
    """
    return _CohortReport(spark, source, cohort_id, out_dir).drug_outcome_summary()


def cohort_report(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    year_start: int | None = None,
    year_end: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run all three analyses for one cohort, write the four CSV outputs, then read them back and summarize them.

    Each run overwrites all outputs, so an interrupted run can be recovered by rerunning it.

    Args:
        source: The location of the tables, or a ``Source`` that also sets the cohort table's name
            and location, or the source name.
        cohort_id: The cohort to report on, also used as the outcome in the drug summary.
        year_start: First year of the two incidence analyses. The drug summary has no year bounds.
        year_end: Last year of the two incidence analyses.
        out_dir: Output folder for the four CSV outputs.
    """
    report = _CohortReport(
        spark, source, cohort_id, out_dir, YearRange(year_start, year_end)
    )
    run_concurrently(
        spark,
        lambda run_analysis: run_analysis(),
        [report.drug_outcome_summary, report.stratified, report.aggregated],
    )
    outputs = [
        (report.file_name(kind), column) for kind, column in _MEASURE_COLUMNS.items()
    ]
    outputs.append((SUMMARY_COPY_NAME, _MEASURE_COLUMNS["drug_outcome_summary"]))
    output_stats = run_concurrently(
        spark, lambda output: describe_csv(spark, report.folder, *output), outputs
    )
    return reduce(DataFrame.union, output_stats)


def incidence_trellis(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    year_start: int | None = None,
    year_end: int | None = None,
) -> DataFrame:
    """Build the data for a cohort's incidence trellis plot: one panel per age band, one line per gender, shared axes."""
    cdm = Cdm(spark, source)
    incidence_df = incidence.compute_stratified_incidence(
        select_cohort(cdm.cohort, cohort_id),
        cdm.person,
        cdm.periods,
        cdm.concept,
        YearRange(year_start, year_end),
    )
    return summaries.build_trellis_data(checkpoint(incidence_df))


class _CohortReport:
    """Runs the analyses for one cohort. Each result is fully materialized before its previous output is overwritten."""

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        cohort_id: int,
        out_dir: str | None,
        years: YearRange = ALL_YEARS,
    ):
        self.cdm = Cdm(spark, source)
        self.source_name = self.cdm.source_name
        self.cohort_id, self.years = cohort_id, years
        self.cohort = select_cohort(self.cdm.cohort, cohort_id)
        self.folder = resolve_output_folder(spark, out_dir)

    def file_name(self, kind: str) -> str:
        return build_result_name(self.cohort_id, self.source_name, kind)

    def stratified(self) -> DataFrame:
        cdm = self.cdm
        result = checkpoint(
            incidence.compute_stratified_incidence(
                self.cohort, cdm.person, cdm.periods, cdm.concept, self.years
            )
        )
        write_csv(result, self.folder, self.file_name("stratified"), STRATUM_COLUMNS)
        return result

    def aggregated(self) -> DataFrame:
        overall_rate = incidence.compute_overall_incidence(
            self.cohort, self.cdm.periods, [self.years]
        )
        result = checkpoint(
            overall_rate.select(
                lit(self.source_name).alias("cdm_source_name"),
                "incidence_per_100k_years",
            )
        )
        write_csv(result, self.folder, self.file_name("aggregated"))
        return result

    def drug_outcome_summary(self) -> DataFrame:
        drug_totals = compute_drug_totals(self.cdm, self.cohort)
        result = checkpoint(
            followup.drug_outcome_summary(drug_totals, self.cdm.concept)
        )
        for name in (self.file_name("drug_outcome_summary"), SUMMARY_COPY_NAME):
            write_csv(result, self.folder, name)
        return result
