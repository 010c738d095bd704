"""Jobs that ingest analysts' cohort files and enrolment corrections.

Jobs that maintain a target table copy it from the source into ``out_dir`` on their first run and
update that copy on later runs. The source itself is never modified.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import changes, incidence, strata, uploads
from cohortlens.plans.steps import run_concurrently
from cohortlens.sources.cdm import Cdm, Source, SourceLike, get_table_path
from cohortlens.sources.csv import write_csv_per_cohort
from cohortlens.sources.schemas import COHORT_COLUMNS
from cohortlens.sources.storage import (
    checkpoint,
    is_write_complete,
    resolve_output_folder,
    write_partitioned,
    write_table,
)
from cohortlens.sources.versions import VersionedTable


def cohort_file_import(
    spark: SparkSession,
    source: SourceLike,
    *,
    table: str = "uploaded_cohort",
    out_dir: str | None = None,
) -> DataFrame:
    """Parse analysts' raw cohort files, and return every line's status and typed values.

    Accepted lines are written to the cohort table ``table`` and rejected lines to ``quarantine/cohort_upload``.
    """
    folder = resolve_output_folder(spark, out_dir)
    parsed_lines = checkpoint(
        uploads.parse_lines(Cdm(spark, source).table("cohort_upload"))
    )
    outputs = [
        (uploads.accepted_episodes(parsed_lines), get_table_path(folder, table)),
        (
            uploads.get_rejected_lines(parsed_lines),
            get_table_path(f"{folder}/quarantine", "cohort_upload"),
        ),
    ]
    run_concurrently(spark, lambda output: write_table(*output), outputs)
    return parsed_lines.select("line_id", "status", *COHORT_COLUMNS)


def uploaded_cohort_incidence(
    spark: SparkSession,
    source: SourceLike,
    *,
    table: str = "uploaded_cohort",
    out_dir: str | None = None,
) -> DataFrame:
    """Import analysts' cohort files into the cohort table ``table`` and compute their stratified incidence.

    The files are ingested by :func:`cohort_file_import`. Each cohort's result is written to
    ``<cohort id>_<source name>_stratified.csv`` in the ``uploaded`` folder.
    """
    folder = resolve_output_folder(spark, out_dir)
    cdm = Cdm(
        spark, replace(Source.of(source), cohort_location=folder, cohort_table=table)
    )
    source_name = cdm.source_name
    cohort_file_import(spark, source, table=table, out_dir=folder)
    rates = checkpoint(
        incidence.stratified_incidence_by_cohort(
            cdm.cohort, cdm.person, cdm.periods, cdm.concept
        )
    )
    write_csv_per_cohort(
        rates, f"{folder}/uploaded", source_name, "stratified", strata.STRATUM_COLUMNS
    )
    return rates


def cohort_table_refresh(
    spark: SparkSession, source: SourceLike, *, out_dir: str | None = None
) -> DataFrame:
    """Replace or add the uploaded cohorts in the target ``shared_cohort``, and return the full target table.

    The target is partitioned by cohort, and only uploaded cohorts are overwritten. New partitions are
    staged and then swapped in whole; if the job fails during the commit, a rerun replaces them all again.
    """
    cdm = Cdm(spark, source)
    target_path = get_table_path(resolve_output_folder(spark, out_dir), "shared_cohort")
    episodes = uploads.accepted_episodes(
        uploads.parse_lines(cdm.table("cohort_upload"))
    ).distinct()

    def write_cohorts(df: DataFrame, origin: str, dynamic_overwrite: bool) -> DataFrame:
        # Rebalance so that a small cohort is written as one file and a large one is split across tasks.
        rebalanced_df = df.selectExpr("*", f"'{origin}' AS origin").hint(
            "rebalance", "cohort_definition_id"
        )
        return write_partitioned(
            rebalanced_df, target_path, "cohort_definition_id", dynamic_overwrite
        )

    if not is_write_complete(spark, target_path):
        write_cohorts(cdm.cohort, "kept", dynamic_overwrite=False)
    return write_cohorts(episodes, "upload", dynamic_overwrite=True)


def observation_period_upsert(
    spark: SparkSession, source: SourceLike, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the period change feed into the target ``observation_period_versions``, and return the result.

    The feed contains all changes since the initial copy of the periods. Each run writes a new version,
    so a failed run leaves the target unchanged. Changes of an unknown type are written to
    ``quarantine/observation_period_change``.
    """
    cdm = Cdm(spark, source)
    folder = resolve_output_folder(spark, out_dir)
    periods = cdm.table("observation_period")
    feed = cdm.table("observation_period_change")
    target = VersionedTable(
        spark, f"{folder}/observation_period_versions", periods.schema
    )
    if not target.versions():
        target.write(0, periods)
    write_table(
        changes.get_invalid_changes(feed),
        get_table_path(f"{folder}/quarantine", "observation_period_change"),
    )
    merged_df = changes.apply_changes(target.latest(), changes.winning_changes(feed))
    return target.write(target.versions()[-1] + 1, merged_df)


def denominator_refresh(
    spark: SparkSession, source: SourceLike, *, out_dir: str | None = None
) -> DataFrame:
    """Update the stored population counts from the period change feed, and return the changes in the counts.

    Version 0 of ``population_versions`` holds the baseline counts. The feed contains all changes
    since that baseline, so each run derives its new version from version 0 and is safe to rerun.
    """
    cdm = Cdm(spark, source)
    periods = cdm.table("observation_period")
    schema = "index_year int, gender string, age_decile bigint, total_count bigint"
    target = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/population_versions", schema
    )
    if 0 not in target.versions():
        target.write(
            0, strata.count_population_by_stratum(cdm.person, periods, cdm.concept)
        )
    latest_changes = checkpoint(
        changes.winning_changes(cdm.table("observation_period_change"))
    )
    deltas = checkpoint(
        changes.compute_population_changes(
            target.read([0]), periods, latest_changes, cdm.person, cdm.concept
        )
    )
    updated_counts = deltas.filter("total_after > 0").withColumnRenamed(
        "total_after", "total_count"
    )
    target.write(target.versions()[-1] + 1, updated_counts)
    return deltas
