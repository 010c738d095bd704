"""Cohort characterization and treatment pattern jobs. Cohort entry is the start of a member's earliest episode."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import characterization, sampling
from cohortlens.operators.case_rules import (
    CaseDefinition,
    CaseRule,
    apply_case_definitions,
)
from cohortlens.operators.cohorts import get_onsets, select_cohort
from cohortlens.operators.observation import (
    build_observation_spans,
    people_with_many_periods,
)
from cohortlens.plans.steps import run_concurrently
from cohortlens.plans.steps import get_task_count
from cohortlens.sources.cdm import Cdm, SourceLike, get_table_path
from cohortlens.sources.storage import checkpoint, resolve_output_folder, write_table
from cohortlens.study import DEFAULT_COHORT_ID, DEFAULT_SEED, STUDY_WINDOW, StudyWindow

# Inclusive start and end of each window, in days relative to cohort entry.
DRUG_USE_WINDOWS = {
    "prior_year": (-365, -1),
    "entry_day": (0, 0),
    "next_year": (1, 365),
}
_CONFIRMED = CaseRule("episode", 30, 365)
_TREATED = CaseRule("era", 0, 30)
CASE_DEFINITIONS = (
    CaseDefinition("confirmed", (_CONFIRMED,)),
    CaseDefinition("treated", (_TREATED,)),
    CaseDefinition(
        "strict", (_CONFIRMED, _TREATED, CaseRule("episode", -365, -1, required=False))
    ),
)


def rule_based_cohorts(
    spark: SparkSession,
    source: SourceLike,
    *,
    definitions: Sequence[CaseDefinition] = CASE_DEFINITIONS,
    window: StudyWindow = STUDY_WINDOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Filter every cohort by case definitions with temporal rules, and write a cohort table named after each definition.

    A subject enters at their earliest observed episode that meets all rules and exits when observation
    ends. The output tables can be used as the source's ``cohort_table`` in any analysis.
    """
    definition_names = [definition.name for definition in definitions]
    if not definition_names or len(set(definition_names)) < len(definition_names):
        raise ValueError("there must be a definition, and each needs a name of its own")
    cdm = Cdm(spark, source)
    output_folder = resolve_output_folder(spark, out_dir)
    num_tasks = get_task_count(cdm, "drug_era", "cohort", "observation_period")
    spans = build_observation_spans(cdm.periods, window, num_tasks)
    hot_keys = people_with_many_periods(cdm.periods)
    entries = checkpoint(
        apply_case_definitions(
            cdm.cohort, cdm.eras, spans, definitions, hot_keys, num_tasks
        )
    )

    def write_cohort_table(name: str) -> DataFrame:
        definition_entries = entries.filter(entries.definition_name == name).drop(
            "definition_name"
        )
        return write_table(
            definition_entries, get_table_path(output_folder, name)
        ).selectExpr(f"'{name}' AS definition_name", "*")

    return reduce(
        DataFrame.union, run_concurrently(spark, write_cohort_table, definition_names)
    )


def cohort_baseline_profile(
    spark: SparkSession, source: SourceLike, *, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Summarize age at entry and observation time before and after entry, by cohort and gender."""
    cdm = Cdm(spark, source)
    spans = build_observation_spans(cdm.periods, window)
    return characterization.summarize_baseline(
        get_onsets(cdm.cohort), cdm.person, spans, cdm.concept
    )


def cohort_overlap(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare cohorts pairwise: how many members they share and which cohort those members enter first."""
    return characterization.compute_cohort_overlap(
        get_onsets(Cdm(spark, source).cohort)
    )


def cohort_drug_use_windows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the proportion of each cohort on each drug in the year before entry, at entry and in the year after."""
    cdm = Cdm(spark, source)
    return characterization.compute_drug_use_by_window(
        get_onsets(cdm.cohort), cdm.eras, DRUG_USE_WINDOWS
    )


def treatment_pathways(
    spark: SparkSession,
    source: SourceLike,
    *,
    days: int = 365,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute the frequency of each sequence of new drugs started after entry, for every cohort."""
    cdm = Cdm(spark, source)
    spans = build_observation_spans(cdm.periods, window)
    return characterization.compute_treatment_pathways(
        get_onsets(cdm.cohort), cdm.eras, spans, days, get_task_count(cdm, "drug_era")
    )


def frequent_drug_sets(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    days: int = 365,
    min_people: int = 5,
    one_in: int = 200,
) -> DataFrame:
    """Mine frequent itemsets, of any size, from the drugs that a cohort's members start before entry."""
    cdm = Cdm(spark, source)
    entries = get_onsets(select_cohort(cdm.cohort, cohort_id))
    return characterization.frequent_drug_sets(
        entries, cdm.eras, days, min_people, one_in
    )


def matched_controls(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    controls: int = 4,
    seed: int = DEFAULT_SEED,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Sample random controls for each observed case, matched on gender and birth year and at risk on the index date."""
    cdm = Cdm(spark, source)
    outcome = select_cohort(cdm.cohort, cohort_id)
    return sampling.sample_matched_controls(
        outcome, cdm.person, cdm.periods, controls, seed, window
    )
