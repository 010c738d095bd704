"""Streaming jobs over cohort episodes. Episodes with a null start date are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.dates import utc_date
from cohortlens.operators import strata
from cohortlens.operators.cohorts import get_episode_intervals, get_episode_years
from cohortlens.operators.incidence import join_cases_to_population
from cohortlens.operators.intervals import merge_intervals
from cohortlens.sources.cdm import Cdm, SourceLike
from cohortlens.sources.schemas import COHORT_COLUMNS, get_schema_ddl
from cohortlens.sources.storage import checkpoint, resolve_output_folder
from cohortlens.sources.versions import (
    BatchIdFilter,
    KeyedTable,
    RunningTotals,
    SortedLog,
    VersionedTable,
)
from cohortlens.streaming.runner import process_available_batches
from cohortlens.study import PERSISTENCE_DAYS

_MEMBER_KEYS = ["cohort_definition_id", "subject_id"]
_SUBJECT_FIRST_KEYS = ["subject_id", "cohort_definition_id"]


def stream_stratified_incidence(
    spark: SparkSession,
    source: SourceLike,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each cohort's stratified incidence, for strata that have cases.

    The stream is deduplicated by person, cohort and year, so only new cases are added to the
    stored counts.
    """
    cdm = Cdm(spark, source)
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_stratified_incidence"
    stratum_schema = (
        "cohort_definition_id bigint, index_year int, gender string, age_decile bigint"
    )
    case_counts = RunningTotals(
        spark, f"{folder}/cases", stratum_schema, ["person_count"]
    )
    results = VersionedTable(
        spark,
        f"{folder}/incidence",
        f"{stratum_schema}, person_count bigint, total_count bigint, incidence double",
    )
    people = SortedLog.at_rest(cdm.person, f"{folder}/person", "person_id")
    genders = strata.get_gender_names(cdm.person, cdm.concept).toDF(
        "concept_id", "concept_name"
    )
    genders = SortedLog.at_rest(genders, f"{folder}/genders", "concept_id").read()
    population = strata.count_population_by_stratum(cdm.person, cdm.periods, genders)
    population = SortedLog.at_rest(
        population, f"{folder}/population", "index_year"
    ).read()

    def apply_batch(batch: DataFrame, version: int) -> None:
        new_cases = checkpoint(batch)
        added = strata.count_cases(
            new_cases, people.read(ids=BatchIdFilter(new_cases, "person_id")), genders
        )
        results.write(
            version,
            join_cases_to_population(
                population, case_counts.update(version, added), "inner"
            ),
        )

    episode_stream = cdm.stream(
        "cohort", *COHORT_COLUMNS, files_per_batch=files_per_batch
    )
    case_stream = get_episode_years(
        episode_stream.filter("cohort_start_date IS NOT NULL")
    ).dropDuplicates()
    process_available_batches(case_stream, apply_batch, folder)
    return results.latest()


def stream_first_outcome(
    spark: SparkSession,
    source: SourceLike,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a registry of first and latest start dates per person and cohort, updated for late-arriving episodes.

    ``first_known_at`` is the load time of the earliest episode, and ``backdated`` indicates whether an
    episode with a later start date was loaded before it.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_first_outcome"
    entries = (
        Cdm(spark, source)
        .stream(
            "cohort",
            *_MEMBER_KEYS,
            "cohort_start_date",
            "loaded_at",
            files_per_batch=files_per_batch,
        )
        .filter("cohort_start_date IS NOT NULL")
        .groupBy(_MEMBER_KEYS)
        .agg(
            *alias_columns(
                first="min(struct(cohort_start_date, loaded_at))",
                last_start="max(cohort_start_date)",
                first_loaded_at="min(loaded_at)",
            )
        )
        .selectExpr(
            *_MEMBER_KEYS,
            "first.cohort_start_date AS first_start",
            "last_start",
            "first.loaded_at AS first_known_at",
            "first_loaded_at < first.loaded_at AS backdated",
        )
    )
    registry = KeyedTable(spark, f"{folder}/registry", entries.schema, _MEMBER_KEYS)
    process_available_batches(
        entries, lambda batch, version: registry.upsert(version, batch), folder
    )
    return registry.read()


def stream_reporting_lag(
    spark: SparkSession,
    source: SourceLike,
    *,
    on_time_days: int = 30,
    late_days: int = 365,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Count episodes per cohort and month by reporting lag (start to first load), to show which months are complete.

    A duplicate with an earlier load time can reduce an episode's lag after it has been counted. Counts are
    therefore stored per day of lag, so the old lag can be retracted and the maximum recomputed.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_reporting_lag"
    episode_keys = [*_SUBJECT_FIRST_KEYS, "cohort_start_date"]
    lags = KeyedTable(
        spark,
        f"{folder}/lags",
        f"{get_schema_ddl('cohort', episode_keys)}, lag_days int",
        episode_keys,
    )
    counts = RunningTotals(
        spark,
        f"{folder}/counts",
        "cohort_definition_id bigint, month_start date, lag_days int",
        ["episodes"],
    )

    def count_by_lag(df: DataFrame) -> DataFrame:
        month = alias_columns(month_start="trunc(cohort_start_date, 'month')")
        return df.groupBy("cohort_definition_id", *month, "lag_days").agg(
            *alias_columns(episodes="count(*)")
        )

    def apply_batch(batch: DataFrame, version: int) -> None:
        previous_lags = checkpoint(_read_affected_rows(lags, version, batch))
        min_lags = (
            batch.unionByName(previous_lags)
            .groupBy(episode_keys)
            .agg(*alias_columns(lag_days="min(lag_days)"))
        )
        counts.update(
            version,
            count_by_lag(lags.upsert(version, min_lags)),
            count_by_lag(previous_lags),
        )

    episode_stream = (
        Cdm(spark, source)
        .stream("cohort", *episode_keys, "loaded_at", files_per_batch=files_per_batch)
        .filter("cohort_start_date IS NOT NULL")
        .select(
            *episode_keys,
            datediff(utc_date("loaded_at"), "cohort_start_date").alias("lag_days"),
        )
    )
    process_available_batches(episode_stream, apply_batch, folder)
    return (
        counts.latest()
        .groupBy("cohort_definition_id", "month_start")
        .agg(
            *alias_columns(
                episodes="sum(episodes)",
                on_time=f"sum(if(lag_days <= {on_time_days:d}, episodes, 0))",
                late=f"sum(if(lag_days > {on_time_days:d} AND lag_days <= {late_days:d}, episodes, 0))",
                very_late=f"sum(if(lag_days > {late_days:d}, episodes, 0))",
                max_lag_days="max(lag_days)",
            )
        )
    )


def stream_cohort_eras(
    spark: SparkSession,
    source: SourceLike,
    *,
    gap_days: int = PERSISTENCE_DAYS,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of cohort eras, built by merging episodes at most ``gap_days`` apart.

    A late-arriving episode can extend an era or merge several, so all eras of the cohort members in a
    batch are recomputed from their stored episodes and replace the previous rows.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/stream_cohort_eras"
    episode_stream = get_episode_intervals(
        Cdm(spark, source).stream(
            "cohort", *COHORT_COLUMNS, files_per_batch=files_per_batch
        )
    )
    episode_stream = episode_stream.withColumnRenamed("person_id", "subject_id")
    episodes = KeyedTable(
        spark, f"{folder}/episodes", episode_stream.schema, _SUBJECT_FIRST_KEYS
    )
    eras = KeyedTable(
        spark,
        f"{folder}/spells",
        f"{get_schema_ddl('cohort', COHORT_COLUMNS)}, episodes bigint",
        _MEMBER_KEYS,
    )

    def apply_batch(batch: DataFrame, version: int) -> None:
        combined = batch.unionByName(_read_affected_rows(episodes, version, batch))
        deduplicated = episodes.upsert(
            version,
            combined.groupBy(*_MEMBER_KEYS, "starts").agg(
                *alias_columns(ends="max(ends)")
            ),
        )
        merged = merge_intervals(
            deduplicated, _MEMBER_KEYS, gap_days, episodes="count(*)"
        )
        eras.upsert(
            version,
            merged.withColumnsRenamed(
                {"starts": "cohort_start_date", "ends": "cohort_end_date"}
            ),
        )

    process_available_batches(episode_stream, apply_batch, folder)
    return eras.read()


def _read_affected_rows(table: KeyedTable, version: int, batch: DataFrame) -> DataFrame:
    """Return the rows stored before ``version`` whose keys appear in ``batch``."""
    subject_rows = table.read(version, BatchIdFilter(batch, "subject_id"))
    return subject_rows.join(
        batch.select(table.keys).distinct(), table.keys, "left_semi"
    )
