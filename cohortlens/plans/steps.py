"""Pipeline steps shared by multiple jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import first_ever, followup, risk
from cohortlens.operators.cohorts import select_cohort
from cohortlens.operators.exposures import get_first_exposures
from cohortlens.operators.skew import compute_task_count
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.schemas import PERSON_KEYS
from cohortlens.study import WASHOUT_DAYS, StudyWindow

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_task_count(cdm: Cdm, *tables: str) -> int:
    """Return the task count for the given patient tables, ignoring those already bucketed by person."""
    unbucketed_tables = [table for table in tables if not cdm.is_bucketed(table)]
    return compute_task_count(
        sum(cdm.table(table, PERSON_KEYS[table]).count() for table in unbucketed_tables)
    )


def first_uses(cdm: Cdm) -> DataFrame:
    """Return each person's first exposure to each drug in the source."""
    return get_first_exposures(cdm.eras, get_task_count(cdm, "drug_era"))


def compute_drug_totals(cdm: Cdm, cohort: DataFrame) -> DataFrame:
    """Compute follow-up totals for every drug in the source, using each cohort in ``cohort`` as an outcome."""
    return followup.compute_drug_followup_totals(
        cdm.eras,
        cdm.periods,
        cohort,
        get_task_count(cdm, "drug_era", "observation_period"),
    )


def followed_users(
    cdm: Cdm, study_end: date, washout_days: int = WASHOUT_DAYS
) -> DataFrame:
    """Return the new users of every drug, with follow-up censored at the study end."""
    return risk.followed_users(first_uses(cdm), cdm.periods, [washout_days], study_end)


def get_users_at_risk(
    cdm: Cdm, cohort_id: int, study_end: date, washout_days: int = WASHOUT_DAYS
) -> DataFrame:
    """Return the new users at risk of the given outcome, with their case flags and days at risk."""
    return risk.time_at_risk(
        followed_users(cdm, study_end, washout_days),
        select_cohort(cdm.cohort, cohort_id),
    )


def compute_population_rates(
    cdm: Cdm, cohort: DataFrame, window: StudyWindow
) -> DataFrame:
    """Compute first-ever incidence from cases and person-days in the whole population, per cohort and stratum."""
    counts = first_ever.compute_first_ever_counts(
        cohort, cdm.person, cdm.periods, cdm.concept, window
    )
    return first_ever.compute_person_time_incidence(counts)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
