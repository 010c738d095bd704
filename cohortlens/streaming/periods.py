"""Streaming jobs over the observation period change feed."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.changes import (
    PERIOD_ID,
    apply_changes,
    aggregate_person_time_by_years,
    winning_changes,
)
from cohortlens.sources.cdm import Cdm, SourceLike
from cohortlens.sources.storage import checkpoint, resolve_output_folder
from cohortlens.sources.versions import (
    BatchIdFilter,
    KeyedTable,
    RunningTotals,
    SortedLog,
)
from cohortlens.streaming.runner import process_available_batches


def stream_observed_person_time(
    spark: SparkSession,
    source: SourceLike,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain period counts and person-years by start and end year, the overall rate's denominator for any year range.

    The totals are initialized from ``observation_period``. The latest change to each period is stored,
    including deletes, so that an older change arriving out of order cannot overwrite it.
    """
    cdm = Cdm(spark, source)
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_observed_person_time"
    periods = SortedLog.at_rest(
        cdm.table("observation_period"), f"{folder}/periods", PERIOD_ID
    )
    change_feed = cdm.stream(
        "observation_period_change", files_per_batch=files_per_batch
    ).drop("loaded_at")
    latest_changes = KeyedTable(
        spark, f"{folder}/winning_changes", change_feed.schema, [PERIOD_ID]
    )
    totals = RunningTotals(
        spark,
        f"{folder}/totals",
        "start_year int, end_year int",
        ["periods", "person_years"],
    )
    if not totals.versions():
        totals.write(0, aggregate_person_time_by_years(periods.read()))

    def apply_batch(batch: DataFrame, version: int) -> None:
        period_filter = BatchIdFilter(batch, PERIOD_ID)
        before = checkpoint(latest_changes.read(version, period_filter))
        after = latest_changes.upsert(
            version, winning_changes(batch.unionByName(before))
        )
        affected_periods = checkpoint(periods.read(ids=period_filter))
        added, retracted = (
            aggregate_person_time_by_years(apply_changes(affected_periods, changes))
            for changes in (after, before)
        )
        totals.update(version, added, retracted)

    process_available_batches(change_feed, apply_batch, folder)
    return totals.latest()
