"""Self-controlled analyses of outcome timing relative to drug initiation.

``users`` is the output of :func:`cohortlens.operators.exposures.select_new_users`. All episodes count, not just the first.
"""

from pyspark.sql import DataFrame

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.dates import date_bucket
from cohortlens.operators.cohorts import get_episode_intervals, get_episode_dates
from cohortlens.operators.exposures import USER_KEYS
from cohortlens.operators.intervals import join_on_person
from cohortlens.operators.observation import SPAN_DATE_COLUMNS, filter_observed
from cohortlens.operators.skew import overlap_join, salted_join

# The steps before and after the index date, plus the index date itself, must fit in one bigint bitmask.
_MOST_STEPS = 31
_BLOCK_DAYS = 64


def count_outcomes_before_after(
    users: DataFrame, spans: DataFrame, cohort: DataFrame, days: int
) -> DataFrame:
    """Count users with each outcome in the ``days`` before and after index, among those observed for both full windows."""
    observed_users = filter_observed(
        users.select(*USER_KEYS, "index_date"),
        spans,
        f"index_date - {days:d}",
        f"index_date + {days:d}",
    )
    # Date buckets are as long as a window, so a window covers the end of one bucket and the start of the
    # next. The first and last episode of each bucket are then enough to tell whether the window contains any.
    bucket_bounds = (
        get_episode_intervals(cohort)
        .groupBy(
            "person_id",
            *alias_columns(
                outcome_cohort_id="cohort_definition_id",
                block=date_bucket("starts", days),
            ),
        )
        .agg(*alias_columns(first_start="min(starts)", last_start="max(starts)"))
    )

    def has_episode_in_window(start_offset: int, end_offset: int) -> str:
        in_window = f"BETWEEN index_date + {start_offset} AND index_date + {end_offset}"
        return f"first_start {in_window} OR last_start {in_window}"

    has_episode_before = has_episode_in_window(-days, -1)
    has_episode_after = has_episode_in_window(1, days)
    case_counts = (
        join_on_person(
            observed_users,
            bucket_bounds,
            f"{has_episode_before} OR {has_episode_after}",
        )
        .groupBy(*USER_KEYS, "outcome_cohort_id")
        .agg(
            *alias_columns(
                case_before=f"bool_or({has_episode_before})",
                case_after=f"bool_or({has_episode_after})",
            )
        )
        .groupBy("drug_concept_id", "outcome_cohort_id")
        .agg(
            *alias_columns(
                cases_before="count_if(case_before)", cases_after="count_if(case_after)"
            )
        )
    )
    return case_counts.join(
        observed_users.groupBy("drug_concept_id").agg(*alias_columns(users="count(*)")),
        "drug_concept_id",
    ).selectExpr(
        "drug_concept_id",
        "outcome_cohort_id",
        "users",
        "cases_before",
        "cases_after",
        "(cases_after + 0.5D) / (cases_before + 0.5D) AS ratio",
    )


def compute_timing_profile(
    users: DataFrame,
    spans: DataFrame,
    outcome: DataFrame,
    step_days: int,
    steps: int,
    hot_keys: dict[int, int],
) -> DataFrame:
    """Compute cases per 1,000 observed users for each of ``steps`` time steps before and after index.

    Step 0 contains only the index date. A user is observed in a step if a single span fully covers it;
    that span need not contain the index date. Person IDs in ``hot_keys`` are salted to mitigate skew.
    """
    if not 0 <= steps <= _MOST_STEPS:
        raise ValueError(f"steps must lie from 0 to {_MOST_STEPS}")

    def build_step_expr(date_expr: str) -> str:
        offset = f"datediff({date_expr}, index_date) / {step_days:d}"
        return f"int(if({date_expr} > index_date, ceil({offset}), floor({offset})))"

    # A span fully covers the steps strictly between those containing the day before it and the day after it.
    profile_bounds = (
        f"index_date - {steps * step_days:d}",
        f"index_date + {steps * step_days:d}",
    )
    observed_step_ranges = (
        overlap_join(users, spans, profile_bounds, SPAN_DATE_COLUMNS, hot_keys)
        .selectExpr(
            *USER_KEYS,
            "index_date",
            f"greatest({build_step_expr('span_start - 1')} + 1, {-steps}) AS first_step",
            f"least({build_step_expr('span_end + 1')} - 1, {steps}) AS last_step",
        )
        .filter("first_step <= last_step")
    )
    episode_step = build_step_expr("episode_date")
    in_observed_step = f"{episode_step} BETWEEN first_step AND last_step"
    return (
        salted_join(
            observed_step_ranges,
            get_episode_dates(outcome),
            "person_id",
            "left",
            in_observed_step,
            hot_keys,
        )
        .groupBy(*USER_KEYS, "first_step", "last_step")
        .agg(
            *alias_columns(
                case_steps=f"coalesce(bit_or(shiftleft(1L, {episode_step} + {steps})), 0)"
            )
        )
        .selectExpr(
            "drug_concept_id",
            "case_steps",
            "explode(sequence(first_step, last_step)) AS step",
        )
        .groupBy("drug_concept_id", "step")
        .agg(
            *alias_columns(
                observed="count(*)", cases=f"sum(bit_get(case_steps, step + {steps}))"
            )
        )
        .selectExpr("*", "1000D * cases / observed AS cases_per_1000")
    )


def find_on_drug_episodes(eras: DataFrame, outcome_dates: DataFrame) -> DataFrame:
    """Join each era to the person's outcome dates between the era start (exclusive) and end (inclusive).

    Dates are grouped into buckets so that the join can skip buckets outside an era without
    checking their individual dates.
    """
    date_buckets = outcome_dates.groupBy(
        "person_id", *alias_columns(block=date_bucket("outcome_date", _BLOCK_DAYS))
    ).agg(
        *alias_columns(
            first_day="min(outcome_date)",
            last_day="max(outcome_date)",
            days="collect_set(outcome_date)",
        )
    )
    overlap_condition = (
        "last_day > drug_era_start_date AND first_day <= drug_era_end_date"
    )
    return (
        salted_join(eras, date_buckets, "person_id", condition=overlap_condition)
        .selectExpr("*", "explode(days) AS outcome_date")
        .filter(
            "outcome_date > drug_era_start_date AND outcome_date <= drug_era_end_date"
        )
        .selectExpr(
            "drug_era_id",
            "outcome_date",
            *USER_KEYS,
            "datediff(outcome_date, drug_era_start_date) AS days_on_drug",
        )
    )
