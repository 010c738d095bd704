"""Build drug exposures and new-user cohorts from drug eras."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.dates import earliest_interval_end
from cohortlens.operators.intervals import join_on_person, merge_intervals
from cohortlens.operators.observation import (
    build_eligible_intervals,
    people_with_many_periods,
    filter_valid_periods,
)
from cohortlens.operators.skew import (
    repartition_if_needed,
    hot_keys,
    needs_repartition,
    get_salt_count,
    salted_join,
)
from cohortlens.study import PERSISTENCE_DAYS, WASHOUT_DAYS

USER_KEYS = ("person_id", "drug_concept_id")


def filter_mapped_eras(eras: DataFrame) -> DataFrame:
    """Drop eras of unmapped drugs, whose concept ID is null, 0 or negative."""
    return eras.filter("drug_concept_id > 0")


def get_distinct_drug_ids(eras: DataFrame) -> DataFrame:
    """Return the distinct mapped drug concept IDs."""
    return filter_mapped_eras(eras).select("drug_concept_id").distinct()


def get_era_intervals(eras: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert mapped eras with a start date to intervals. An end that is null or before the start is set to the start."""
    return (
        filter_mapped_eras(eras)
        .filter("drug_era_start_date IS NOT NULL")
        .selectExpr(
            *USER_KEYS,
            "drug_era_start_date AS starts",
            "greatest(drug_era_start_date, drug_era_end_date) AS ends",
            *extra_columns,
        )
    )


def get_valid_era_intervals(eras: DataFrame) -> DataFrame:
    """Convert mapped eras to intervals, dropping those with null or reversed dates."""
    return get_era_intervals(eras.filter("drug_era_start_date <= drug_era_end_date"))


def collapse_eras(
    eras: DataFrame, gap_days: int = PERSISTENCE_DAYS, num_partitions: int = 1
) -> DataFrame:
    """Merge eras of the same person and drug that are at most ``gap_days`` apart. Requires ``drug_era_id``."""
    # Rows with the same ID are duplicates and share a start date, so distinct counts per start are additive.
    merged = merge_intervals(
        get_era_intervals(eras, "drug_era_id"),
        USER_KEYS,
        gap_days,
        num_partitions,
        source_eras="count(DISTINCT drug_era_id)",
    )
    return merged.withColumnsRenamed({"starts": "era_start", "ends": "era_end"})


def get_earliest_interval(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    num_partitions: int = 1,
) -> DataFrame:
    """Return the earliest interval for each key, as ``index_date`` and ``exposure_end``.

    Ties are broken by the earliest end, and null dates sort last. Rows are repartitioned into ``num_partitions``
    by the first key, an ID. Only hot keys are pre-aggregated before that shuffle, as the rest would barely shrink.
    """
    if needs_repartition(df, num_partitions):
        df = df.select(*keys, start_col, end_col)
        if hot_ids := hot_keys(df, keys[0]):
            is_hot = get_salt_count(keys[0], hot_ids) > 1
            df = df.filter(~is_hot).union(
                get_earliest_interval(df.filter(is_hot), keys, start_col, end_col)
            )
        df = repartition_if_needed(df, num_partitions, keys[0])
    return df.groupBy(*keys).agg(
        *alias_columns(
            index_date=f"min({start_col})",
            exposure_end=earliest_interval_end(start_col, end_col),
        )
    )


def get_first_exposures(eras: DataFrame, num_partitions: int = 1) -> DataFrame:
    """Return each person's first era of each mapped drug. ``index_date`` is null if no era has a start date."""
    return get_earliest_interval(
        filter_mapped_eras(eras),
        USER_KEYS,
        "drug_era_start_date",
        "drug_era_end_date",
        num_partitions,
    )


def select_new_users(
    exposures: DataFrame, periods: DataFrame, washouts: Sequence[int] = (WASHOUT_DAYS,)
) -> DataFrame:
    """Return one row per first exposure and washout it satisfies, with ``washout_days`` and ``observation_end``.

    The first era is selected before the washout is applied, so there is no fallback to a later era if it fails.
    """
    eligible_intervals = build_eligible_intervals(periods, washouts)
    return join_on_person(
        exposures, eligible_intervals, "index_date BETWEEN starts AND ends"
    ).drop("starts", "ends")


def new_user_cohort(
    eras: DataFrame,
    periods: DataFrame,
    washout_days: int = WASHOUT_DAYS,
    num_partitions: int = 1,
) -> DataFrame:
    """Build one cohort per drug, with a row for each first era and period row in which it satisfies the washout."""
    washout_condition = f"index_date BETWEEN starts + {washout_days:d} AND ends"
    first_exposures = get_first_exposures(eras, num_partitions)
    hot_persons = people_with_many_periods(periods)
    new_users = salted_join(
        filter_valid_periods(periods),
        first_exposures,
        "person_id",
        condition=washout_condition,
        hot=hot_persons,
        tasks=num_partitions,
    )
    return exposures_to_cohort(new_users)


def exposures_to_cohort(exposures: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert exposures to the cohort table schema, using the drug concept ID as the cohort ID."""
    return exposures.selectExpr(
        "drug_concept_id AS cohort_definition_id",
        "person_id AS subject_id",
        "index_date AS cohort_start_date",
        "exposure_end AS cohort_end_date",
        *extra_columns,
    )
