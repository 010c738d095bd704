"""Drug-outcome analysis jobs. In single-outcome jobs, ``cohort_id`` identifies the outcome cohort."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from cohortlens.operators import (
    drug_pairs,
    expected,
    exposures,
    followup,
    incidence,
    risk,
    strata,
    timing,
    vocabulary,
)
from cohortlens.operators.cohorts import get_cohort_members, select_cohort
from cohortlens.operators.observation import (
    build_observation_spans,
    people_with_many_periods,
)
from cohortlens.operators.persistence import compute_persistence
from cohortlens.plans.steps import (
    compute_drug_totals,
    first_uses,
    followed_users,
    compute_population_rates,
    get_task_count,
    get_users_at_risk,
)
from cohortlens.sources.cdm import Cdm, SourceLike, get_table_path
from cohortlens.sources.schemas import ERA_COLUMNS
from cohortlens.sources.storage import (
    checkpoint,
    resolve_output_folder,
    repartition_across_cores,
    write_partitioned,
    write_table,
)
from cohortlens.study import DEFAULT_COHORT_ID, STUDY_WINDOW, WASHOUT_DAYS, StudyWindow


def new_user_cohort(
    spark: SparkSession,
    source: SourceLike,
    *,
    washout_days: int = WASHOUT_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the ``new_user_cohort`` table: one cohort per drug, built from first eras that satisfy the washout period."""
    cdm = Cdm(spark, source)
    cohort = exposures.new_user_cohort(
        cdm.eras, cdm.periods, washout_days, get_task_count(cdm, "drug_era")
    )
    return write_table(
        cohort, get_table_path(resolve_output_folder(spark, out_dir), "new_user_cohort")
    )


def first_outcome(
    spark: SparkSession, source: SourceLike, *, out_dir: str | None = None
) -> DataFrame:
    """Write the ``first_outcome`` table: each person's earliest entry date in each cohort."""
    first_outcomes = get_cohort_members(Cdm(spark, source).cohort).selectExpr(
        "person_id",
        "cohort_definition_id AS condition_concept_id",
        "onset AS condition_start_date",
    )
    return write_table(
        first_outcomes,
        get_table_path(resolve_output_folder(spark, out_dir), "first_outcome"),
    )


def time_at_risk(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    washout_days: int = WASHOUT_DAYS,
    study_end: date = STUDY_WINDOW.end,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``time_at_risk``: one row per new user and drug, with per-protocol and intention-to-treat days and case flags."""
    users_at_risk = get_users_at_risk(
        Cdm(spark, source), cohort_id, study_end, washout_days
    ).select(risk.TIME_AT_RISK)
    return write_table(
        users_at_risk,
        get_table_path(resolve_output_folder(spark, out_dir), "time_at_risk"),
    )


def drug_outcome_all_cohorts(
    spark: SparkSession, source: SourceLike, *, out_dir: str | None = None
) -> DataFrame:
    """Write the drug-outcome summary for every outcome cohort to ``drug_outcomes``, partitioned by outcome.

    All outcomes are computed in one pass and the table is overwritten in a single commit, so a
    restart cannot produce duplicate rows.
    """
    path = get_table_path(resolve_output_folder(spark, out_dir), "drug_outcomes")
    summary = repartition_across_cores(
        _summarize_all_outcomes(Cdm(spark, source)), "condition_concept_id"
    )
    return write_partitioned(summary, path, "condition_concept_id")


def top_drugs_per_outcome(
    spark: SparkSession, source: SourceLike, *, count: int = 10, min_cases: int = 3
) -> DataFrame:
    """List the drugs with the highest on-treatment rate for each outcome, for review."""
    return followup.select_top_drugs(
        _summarize_all_outcomes(Cdm(spark, source)), count, min_cases
    )


def cohort_outcome_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize how often the newly diagnosed members of each cohort later enter each other cohort."""
    cdm = Cdm(spark, source)
    return followup.summarize_cohort_outcomes(
        cdm.cohort, cdm.periods, get_task_count(cdm, "cohort", "observation_period")
    )


def drug_class_outcome_summary(
    spark: SparkSession, source: SourceLike, *, cohort_id: int = DEFAULT_COHORT_ID
) -> DataFrame:
    """Compute the drug-outcome summary for new users of each drug class, at every level of the hierarchy."""
    cdm = Cdm(spark, source)
    ancestors = checkpoint(
        vocabulary.get_drug_ancestors(
            exposures.get_distinct_drug_ids(cdm.eras), cdm.relationships
        )
    )
    outcome = select_cohort(cdm.cohort, cohort_id)
    num_tasks = get_task_count(cdm, "drug_era", "observation_period")
    return followup.summarize_class_outcomes(
        cdm.eras, cdm.periods, outcome, cdm.concept, ancestors, num_tasks
    )


def followup_breakdown(
    spark: SparkSession, source: SourceLike, *, cohort_id: int = DEFAULT_COHORT_ID
) -> DataFrame:
    """Break down each drug's time at risk: total follow-up, follow-up of people with a prior outcome, and time after onset."""
    cdm = Cdm(spark, source)
    drug_totals = compute_drug_totals(cdm, select_cohort(cdm.cohort, cohort_id))
    return followup.compute_followup_breakdown(drug_totals)


def new_user_attrition(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    washout_days: int = WASHOUT_DAYS,
) -> DataFrame:
    """Count the users that each inclusion criterion removes from each drug's population at risk."""
    cdm = Cdm(spark, source)
    num_tasks = get_task_count(cdm, "drug_era", "observation_period")
    return risk.new_user_attrition(
        cdm.eras,
        cdm.periods,
        select_cohort(cdm.cohort, cohort_id),
        washout_days,
        num_tasks,
    )


def drug_outcome_as_of_releases(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    first_release: int = STUDY_WINDOW.start.year + 1,
    last_release: int = STUDY_WINDOW.end.year,
) -> DataFrame:
    """Compute each drug's outcome rate as of every year end, to show the effect of late-arriving data."""
    cdm = Cdm(spark, source)
    eras = cdm.table("drug_era", *ERA_COLUMNS, "loaded_at")
    outcome = select_cohort(cdm.table("cohort"), cohort_id)
    return risk.rates_by_release(
        eras, cdm.periods, outcome, first_release, last_release
    )


def drug_initiation_by_stratum(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the stratified incidence of new use of each drug. Strata without new users are omitted."""
    cdm = Cdm(spark, source)
    new_users = _get_new_users(cdm).withColumn("index_year", year("index_date"))
    return incidence.join_cases_to_population(
        strata.count_population_by_stratum(cdm.person, cdm.periods, cdm.concept),
        strata.count_cases(new_users, cdm.person, cdm.concept, "drug_concept_id"),
        "inner",
    )


def washout_sensitivity(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    washouts: Sequence[int] = (0, 90, 180, 365, 730),
    study_end: date = STUDY_WINDOW.end,
) -> DataFrame:
    """Compute each drug's population at risk and outcome rate for several washout lengths."""
    cdm = Cdm(spark, source)
    users = risk.followed_users(first_uses(cdm), cdm.periods, washouts, study_end)
    users_at_risk = risk.time_at_risk(users, select_cohort(cdm.cohort, cohort_id))
    return risk.itt_rates(users_at_risk, "washout_days", "drug_concept_id")


def risk_window_incidence(
    spark: SparkSession,
    source: SourceLike,
    *,
    first_days: Sequence[int] = (1, 31, 91, 181, 366),
    study_end: date = STUDY_WINDOW.end,
) -> DataFrame:
    """Compute all outcome rates in successive risk windows after drug initiation, to separate early from late effects."""
    cdm = Cdm(spark, source)
    return risk.rates_by_window(followed_users(cdm, study_end), cdm.cohort, first_days)


def drug_outcome_by_stratum(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    study_end: date = STUDY_WINDOW.end,
) -> DataFrame:
    """Compute each drug's outcome rates by gender and age band, to identify higher-risk subgroups."""
    cdm = Cdm(spark, source)
    return risk.rates_by_stratum(
        get_users_at_risk(cdm, cohort_id, study_end), cdm.person, cdm.concept
    )


def drug_outcome_observed_expected(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compare each drug's observed cases with those expected from population rates by year, gender and age."""
    cdm = Cdm(spark, source)
    population_rates = compute_population_rates(
        cdm, select_cohort(cdm.cohort, cohort_id), window
    )
    return expected.compute_observed_expected(
        get_users_at_risk(cdm, cohort_id, window.end),
        cdm.person,
        cdm.concept,
        population_rates,
    )


def outcome_free_survival(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    study_end: date = STUDY_WINDOW.end,
) -> DataFrame:
    """Compute a survival curve for each drug: the proportion of new users who remain outcome-free over follow-up."""
    return risk.survival_curves(
        get_users_at_risk(Cdm(spark, source), cohort_id, study_end)
    )


def self_controlled_screen(
    spark: SparkSession,
    source: SourceLike,
    *,
    days: int = 180,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compare the same new users in equal windows before and after initiation, for every drug-outcome pair."""
    cdm = Cdm(spark, source)
    return timing.count_outcomes_before_after(
        _get_new_users(cdm),
        build_observation_spans(cdm.periods, window),
        cdm.cohort,
        days,
    )


def outcome_timing_profile(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    step_days: int = 30,
    steps: int = 12,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute outcome frequency in time steps around drug initiation, to distinguish indications from drug effects."""
    cdm = Cdm(spark, source)
    spans = build_observation_spans(cdm.periods, window)
    hot_keys = people_with_many_periods(cdm.periods)
    return timing.compute_timing_profile(
        _get_new_users(cdm),
        spans,
        select_cohort(cdm.cohort, cohort_id),
        step_days,
        steps,
        hot_keys,
    )


def same_class_comparison(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    study_end: date = STUDY_WINDOW.end,
) -> DataFrame:
    """Compare outcome rates between new users of comparator drugs in the same class, adjusted for age and gender."""
    cdm = Cdm(spark, source)
    classes = checkpoint(
        vocabulary.get_direct_classes(
            exposures.get_distinct_drug_ids(cdm.eras), cdm.relationships
        )
    )
    return drug_pairs.compare_same_class_drugs(
        get_users_at_risk(cdm, cohort_id, study_end), cdm.person, classes
    )


def concomitant_drug_outcomes(
    spark: SparkSession,
    source: SourceLike,
    *,
    cohort_id: int = DEFAULT_COHORT_ID,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute outcome rates during concomitant use of two drugs, to screen for interactions."""
    cdm = Cdm(spark, source)
    num_tasks = get_task_count(cdm, "drug_era")
    spans = build_observation_spans(cdm.periods, window, num_tasks)
    hot_keys = people_with_many_periods(cdm.periods)
    outcome = select_cohort(cdm.cohort, cohort_id)
    at_risk_exposures = drug_pairs.build_at_risk_exposures(
        cdm.eras, spans, outcome, hot_keys, num_tasks
    )
    return drug_pairs.compute_concomitant_rates(
        checkpoint(at_risk_exposures), num_tasks
    )


def treatment_persistence(
    spark: SparkSession,
    source: SourceLike,
    *,
    days: int = 365,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Count the new users of each drug who persist, switch within its class, restart or discontinue within ``days``.

    This explains why per-protocol and intention-to-treat rates differ. Only users observed for all ``days`` are included.
    """
    cdm = Cdm(spark, source)
    classes = checkpoint(
        vocabulary.get_direct_classes(
            exposures.get_distinct_drug_ids(cdm.eras), cdm.relationships
        )
    )
    num_tasks = get_task_count(cdm, "drug_era")
    return compute_persistence(
        cdm.eras,
        cdm.periods,
        build_observation_spans(cdm.periods, window),
        classes,
        days,
        num_tasks,
    )


def _get_new_users(cdm: Cdm) -> DataFrame:
    return exposures.select_new_users(first_uses(cdm), cdm.periods)


def _summarize_all_outcomes(cdm: Cdm) -> DataFrame:
    return followup.drug_outcome_summary(
        compute_drug_totals(cdm, cdm.cohort), cdm.concept
    )
