"""Streaming jobs over drug eras, alone or combined with outcome episodes."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.columns import alias_columns
from cohortlens.operators import exposures, followup
from cohortlens.operators.cohorts import select_cohort
from cohortlens.operators.intervals import join_on_person
from cohortlens.operators.observation import build_eligible_intervals
from cohortlens.operators.timing import find_on_drug_episodes
from cohortlens.sources.cdm import Cdm, SourceLike
from cohortlens.sources.schemas import COHORT_COLUMNS, ERA_COLUMNS, get_schema_ddl
from cohortlens.sources.storage import checkpoint, resolve_output_folder
from cohortlens.sources.versions import (
    BatchIdFilter,
    KeyedTable,
    RunningTotals,
    SortedLog,
    VersionedTable,
)
from cohortlens.streaming.runner import process_available_batches
from cohortlens.study import DEFAULT_COHORT_ID, WASHOUT_DAYS


def stream_new_user_cohort(
    spark: SparkSession,
    source: SourceLike,
    *,
    washout_days: int = WASHOUT_DAYS,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a new-user cohort table with one row per drug and person.

    The streaming state holds every first era, whether or not it satisfies the washout. A late-arriving
    earlier era updates the stored row, or deletes it if that era fails the washout.
    """
    cdm = Cdm(spark, source)
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_new_user_cohort"
    cohort = KeyedTable(
        spark,
        f"{folder}/cohort",
        get_schema_ddl("cohort", COHORT_COLUMNS),
        COHORT_COLUMNS[:2],
    )
    eligible = build_eligible_intervals(cdm.periods, [washout_days]).select(
        "person_id", "starts", "ends"
    )
    eligible_log = SortedLog.at_rest(eligible, f"{folder}/stretches", "person_id")

    def apply_batch(batch: DataFrame, version: int) -> None:
        first_exposures = checkpoint(batch)
        intervals = eligible_log.read(ids=BatchIdFilter(first_exposures, "person_id"))
        joined = join_on_person(
            first_exposures, intervals, "index_date BETWEEN starts AND ends", "left"
        )
        cohort.upsert(
            version,
            exposures.exposures_to_cohort(joined, "starts"),
            deleted="starts IS NULL",
        )

    eras = cdm.stream("drug_era", *ERA_COLUMNS, files_per_batch=files_per_batch)
    process_available_batches(exposures.get_first_exposures(eras), apply_batch, folder)
    return cohort.read()


def stream_drug_outcome_summary(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the drug-outcome summary from the drug era and outcome episode streams.

    The totals are additive across people. For each person in a batch, the previous contribution is
    retracted and the new one is added, so totals can decrease and a drug can drop out of the summary.
    """
    cdm = Cdm(spark, source)
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_drug_outcome_summary"
    eras = exposures.filter_mapped_eras(
        cdm.stream("drug_era", *ERA_COLUMNS, files_per_batch=files_per_batch)
    )
    episodes = select_cohort(
        cdm.stream("cohort", *COHORT_COLUMNS, files_per_batch=files_per_batch),
        cohort_id,
    )
    # Union the two streams; episode rows are identified by a null drug_concept_id.
    event_stream = eras.toDF(
        *exposures.USER_KEYS, "index_date", "exposure_end"
    ).unionByName(
        episodes.select(
            *alias_columns(person_id="subject_id", index_date="cohort_start_date")
        ),
        allowMissingColumns=True,
    )
    first_events = KeyedTable(
        spark, f"{folder}/firsts", event_stream.schema, ["person_id"]
    )
    totals = RunningTotals(
        spark,
        f"{folder}/totals",
        "drug_concept_id bigint, outcome_cohort_id bigint",
        followup.TOTAL_COLUMNS,
    )
    concept = cdm.concept
    summary = VersionedTable(
        spark,
        f"{folder}/summary",
        followup.drug_outcome_summary(totals.empty, concept).schema,
    )
    all_periods = SortedLog.at_rest(cdm.periods, f"{folder}/periods", "person_id")

    def compute_totals(events: DataFrame, periods: DataFrame) -> DataFrame:
        outcomes = events.filter("drug_concept_id IS NULL").selectExpr(
            "person_id",
            f"{cohort_id:d}L AS outcome_cohort_id",
            "index_date AS outcome_date",
        )
        return followup.compute_followup_totals(
            events.filter("drug_concept_id IS NOT NULL"), periods, outcomes
        )

    def apply_batch(batch: DataFrame, version: int) -> None:
        person_filter = BatchIdFilter(batch, "person_id")
        periods = checkpoint(all_periods.read(ids=person_filter))
        retracted = None
        if version > 1:
            previous = checkpoint(first_events.read(version, person_filter))
            batch = batch.unionByName(previous)
            retracted = compute_totals(previous, periods)
        earliest = exposures.get_earliest_interval(
            batch, exposures.USER_KEYS, "index_date", "exposure_end"
        )
        updated_totals = totals.update(
            version,
            compute_totals(first_events.upsert(version, earliest), periods),
            retracted,
        )
        summary.write(version, followup.drug_outcome_summary(updated_totals, concept))

    process_available_batches(event_stream, apply_batch, folder)
    return summary.latest()


def stream_on_drug_alerts(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Append one alert for each day on which an outcome episode starts during a drug era, regardless of arrival order.

    A stream-stream join without a watermark would keep every era in executor state indefinitely.
    Processed eras and episodes are stored as Parquet instead, sorted by person. Each alert is emitted
    exactly once, by the batch containing whichever of its two records arrives last.
    """
    cdm = Cdm(spark, source)
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_on_drug_alerts"
    eras = exposures.filter_mapped_eras(
        cdm.stream(
            "drug_era", "drug_era_id", *ERA_COLUMNS, files_per_batch=files_per_batch
        )
    )
    eras = eras.filter("drug_era_start_date < drug_era_end_date")
    episodes = (
        select_cohort(
            cdm.stream("cohort", *COHORT_COLUMNS, files_per_batch=files_per_batch),
            cohort_id,
        )
        .select(
            *alias_columns(person_id="subject_id", outcome_date="cohort_start_date")
        )
        .filter("outcome_date IS NOT NULL")
    )
    seen_eras = SortedLog(spark, f"{folder}/eras", eras.schema, "person_id")
    seen_episodes = SortedLog(spark, f"{folder}/episodes", episodes.schema, "person_id")
    alert_schema = "drug_era_id bigint, outcome_date date, person_id bigint, drug_concept_id bigint, days_on_drug int"
    alerts = SortedLog(spark, f"{folder}/alerts", alert_schema, "person_id")

    def apply_batch(batch: DataFrame, version: int) -> None:
        person_filter = BatchIdFilter(batch, "person_id")

        def read_and_append_new(
            table: SortedLog, incoming: DataFrame, keys: list[str]
        ) -> tuple[DataFrame, DataFrame]:
            existing = checkpoint(table.read(version, person_filter))
            return existing, table.append(
                version,
                incoming.select(existing.columns)
                .distinct()
                .join(existing, keys, "left_anti"),
            )

        old_eras, new_eras = read_and_append_new(
            seen_eras, batch.filter("outcome_date IS NULL"), ["drug_era_id"]
        )
        old_episodes, new_episodes = read_and_append_new(
            seen_episodes, batch.filter("outcome_date IS NOT NULL"), episodes.columns
        )
        new_alerts = find_on_drug_episodes(
            new_eras, old_episodes.union(new_episodes)
        ).union(find_on_drug_episodes(old_eras, new_episodes))
        alerts.append(version, new_alerts)

    process_available_batches(
        eras.unionByName(episodes, allowMissingColumns=True), apply_batch, folder
    )
    return alerts.read()
