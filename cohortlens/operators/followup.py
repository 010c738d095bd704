"""Per-protocol (PP) and intention-to-treat (ITT) outcome summaries for new users.

An exposure is counted once for each ordered pair of the person's period rows that contain its index date,
where the first row satisfies the washout and the second ends ITT follow-up. Duplicate and overlapping
periods therefore multiply its count. The pairs are never materialized: see :func:`compute_followup_totals`.
An outcome on or before the index date excludes the exposure, and one on the last day of follow-up counts as
a case. Per-protocol follow-up runs to the end of the exposure, even if observation ends earlier.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.dates import DAYS_PER_YEAR, days_to_years
from cohortlens.functions.rates import proportion_per_1000, rate_per_1000
from cohortlens.operators.cohorts import rename_as_outcomes, get_cohort_members
from cohortlens.operators.exposures import get_earliest_interval, get_first_exposures
from cohortlens.operators.observation import (
    people_with_many_periods,
    compute_period_coverage,
    filter_valid_periods,
)
from cohortlens.operators.skew import (
    point_in_interval_join,
    repartition_if_needed,
    lookup_join,
    needs_repartition,
    salted_join,
    split_hot_keys,
)
from cohortlens.operators.vocabulary import with_concept_name
from cohortlens.study import WASHOUT_DAYS

_IS_PRIOR_OUTCOME = "outcome_date <= index_date"
_IS_POST_INDEX_OUTCOME = "outcome_date > index_date"
_IS_PP_CASE = f"{_IS_POST_INDEX_OUTCOME} AND outcome_date <= exposure_end"

# Total follow-up before any exclusion or censoring for outcomes.
_GROSS_TOTALS = {
    "exposures": "copies",
    "pp_days_total": "pp_days",
    "itt_days_total": "itt_days",
}
# Outcome adjustments, as column name -> (condition, expression to sum).
_ADJUSTMENTS = {
    "prior_exposures": (_IS_PRIOR_OUTCOME, "copies"),
    "pp_days_prior": (_IS_PRIOR_OUTCOME, "pp_days"),
    "itt_days_prior": (_IS_PRIOR_OUTCOME, "itt_days"),
    "pp_cases": (_IS_PP_CASE, "copies"),
    "pp_days_after": (_IS_PP_CASE, "copies * datediff(exposure_end, outcome_date)"),
    "itt_cases": (_IS_POST_INDEX_OUTCOME, "washed_out * reaching_outcome"),
    "itt_days_after": (_IS_POST_INDEX_OUTCOME, "washed_out * days_past_outcome"),
}
TOTAL_COLUMNS = [*_GROSS_TOTALS, *_ADJUSTMENTS]

RATE_COLUMNS = [
    "num_persons_pp_risk",
    "num_persons_post_pp",
    "pt_pp",
    "ip_pp_1000pp",
    "ir_pp_1000pp",
    "num_persons_post_itt",
    "pt_itt",
    "ip_itt_1000pp",
    "ir_itt_1000pp",
]


def compute_followup_totals(
    exposures: DataFrame,
    periods: DataFrame,
    outcomes: DataFrame,
    group_col: str = "drug_concept_id",
    washout_days: int = WASHOUT_DAYS,
    tasks: int = 1,
) -> DataFrame:
    """Compute the integer ``TOTAL_COLUMNS`` per ``group_col`` and outcome, additive across disjoint sets of people.

    The row with a null ``outcome_cohort_id`` covers all people, and every other row covers the people
    who have that outcome on any date. People are never replicated for outcomes they do not have.

    Periods are split into disjoint intervals that carry a period count and a sum of end dates, so an
    exposure matches one interval per outcome however many period rows contain it. If ``exposures`` is already
    in ``tasks`` partitions by person, the intervals are co-partitioned with it and it is not shuffled again.
    """
    hot_persons = people_with_many_periods(periods)
    regular_periods, hot_periods = split_hot_keys(
        filter_valid_periods(periods), "person_id", hot_persons
    )
    eligible_intervals = _build_eligible_intervals(
        regular_periods, outcomes, washout_days, {}, tasks
    )
    if hot_persons:
        eligible_intervals = eligible_intervals.unionByName(
            _build_eligible_intervals(
                hot_periods, outcomes, washout_days, hot_persons, tasks
            )
        )
    else:
        eligible_intervals = repartition_if_needed(
            eligible_intervals, tasks, "person_id"
        )
    return (
        point_in_interval_join(
            exposures, eligible_intervals, "index_date", hot_persons, tasks
        )
        .selectExpr(
            "*",
            "washed_out * holding AS copies",
            "washed_out * holding * coalesce(datediff(exposure_end, index_date), 0) AS pp_days",
            "washed_out * (summed_ends - holding * unix_date(index_date)) AS itt_days",
        )
        .groupBy(group_col, "outcome_cohort_id")
        .agg(
            *alias_columns(
                **{name: f"sum({expr})" for name, expr in _GROSS_TOTALS.items()}
            ),
            *alias_columns(
                **{
                    name: f"sum(if({condition}, {expr}, 0))"
                    for name, (condition, expr) in _ADJUSTMENTS.items()
                }
            ),
        )
    )


def compute_drug_followup_totals(
    eras: DataFrame, periods: DataFrame, cohort: DataFrame, tasks: int = 1
) -> DataFrame:
    """Run :func:`compute_followup_totals` on each drug's first exposures, with every cohort as an outcome."""
    return compute_followup_totals(
        get_first_exposures(eras, tasks),
        periods,
        rename_as_outcomes(get_cohort_members(cohort)),
        tasks=tasks,
    )


def compute_outcome_rates(
    totals: DataFrame, group_col: str = "drug_concept_id"
) -> DataFrame:
    """Derive net people at risk, cases, person-years, proportions and rates from :func:`compute_followup_totals`.

    An exposure-outcome pair is included if any of its new users has the outcome on any date, so it may have no cases.
    """
    gross_totals = {
        name: F.max(F.expr(f"if(outcome_cohort_id IS NULL, {name}, NULL)")).over(
            Window.partitionBy(group_col)
        )
        for name in _GROSS_TOTALS
    }
    rates = (
        totals.withColumns(gross_totals)
        .filter("outcome_cohort_id IS NOT NULL")
        .selectExpr("*", "exposures - prior_exposures AS num_persons_pp_risk")
    )
    for analysis in ("pp", "itt"):
        net_days = (
            f"{analysis}_days_total - {analysis}_days_prior - {analysis}_days_after"
        )
        rates = rates.withColumn(f"pt_{analysis}", days_to_years(net_days)).withColumns(
            {
                f"num_persons_post_{analysis}": col(f"{analysis}_cases"),
                f"ip_{analysis}_1000pp": proportion_per_1000(
                    f"{analysis}_cases", "num_persons_pp_risk"
                ),
                f"ir_{analysis}_1000pp": rate_per_1000(
                    f"{analysis}_cases", f"pt_{analysis}"
                ),
            }
        )
    return rates.select(group_col, "outcome_cohort_id", *RATE_COLUMNS)


def drug_outcome_summary(totals: DataFrame, concept: DataFrame) -> DataFrame:
    """Return :func:`compute_outcome_rates` in the published schema, for drugs that have a concept row.

    That schema treats each drug as a cohort: ``cohort_definition_id`` is the drug concept ID, and two columns
    hold the outcome cohort ID.
    """
    return with_concept_name(
        compute_outcome_rates(totals),
        concept,
        "drug_concept_id",
        "drug_cohort_definition_name",
    ).selectExpr(
        "drug_concept_id AS cohort_definition_id",
        "drug_cohort_definition_name",
        "outcome_cohort_id AS condition_concept_id",
        "outcome_cohort_id AS phenotype_cohort_definition_name",
        *RATE_COLUMNS,
    )


def compute_followup_breakdown(totals: DataFrame) -> DataFrame:
    """Return each drug's gross follow-up and the deductions from it. ``totals`` must cover a single outcome."""
    metrics = ["exposures", "prior_exposures"]
    metrics += [
        f"{analysis}_days_{component}"
        for analysis in ("pp", "itt")
        for component in ("total", "prior", "after")
    ]
    aggregations = {
        name: (
            f"sum(if(outcome_cohort_id IS NULL, {name}, 0))"
            if name in _GROSS_TOTALS
            else f"sum({name})"
        )
        for name in metrics
    }
    return totals.groupBy("drug_concept_id").agg(*alias_columns(**aggregations))


def summarize_cohort_outcomes(
    cohort: DataFrame, periods: DataFrame, tasks: int = 1
) -> DataFrame:
    """Compute outcome rates with each cohort's first episodes as exposures and every other cohort as an outcome."""
    group_col = "target_cohort_id"
    episodes = cohort.withColumnsRenamed(
        {"cohort_definition_id": group_col, "subject_id": "person_id"}
    )
    first_episodes = get_earliest_interval(
        episodes,
        ["person_id", group_col],
        "cohort_start_date",
        "cohort_end_date",
        tasks,
    )
    totals = compute_followup_totals(
        first_episodes,
        periods,
        rename_as_outcomes(get_cohort_members(cohort)),
        group_col,
        tasks=tasks,
    )
    return compute_outcome_rates(totals, group_col).filter(
        f"{group_col} <> outcome_cohort_id"
    )


def summarize_class_outcomes(
    eras: DataFrame,
    periods: DataFrame,
    cohort: DataFrame,
    concept: DataFrame,
    ancestors: DataFrame,
    tasks: int = 1,
) -> DataFrame:
    """Compute the rates of one outcome per drug class, using each person's first era of any drug in the class.

    ``ancestors`` comes from :func:`cohortlens.operators.vocabulary.get_drug_ancestors`. The first era of a
    class is the first era of one of its drugs, so only first eras are joined to their ancestor classes.
    Rows are split into ``tasks`` partitions by person beforehand, so the fan-out stays within each partition.
    """
    group_col = "class_concept_id"
    drug_classes = ancestors.filter("min_levels > 0").selectExpr(
        "drug_concept_id", f"ancestor_concept_id AS {group_col}"
    )
    class_exposures = lookup_join(
        get_first_exposures(eras, tasks), drug_classes, "drug_concept_id"
    )
    exposures = get_earliest_interval(
        class_exposures, ["person_id", group_col], "index_date", "exposure_end"
    )
    rates = compute_outcome_rates(
        compute_followup_totals(
            exposures,
            periods,
            rename_as_outcomes(get_cohort_members(cohort)),
            group_col,
            tasks=tasks,
        ),
        group_col,
    )
    return with_concept_name(rates, concept, group_col, "class_name").select(
        group_col, "class_name", *RATE_COLUMNS
    )


def select_top_drugs(summary: DataFrame, top_n: int, min_cases: int) -> DataFrame:
    """Return the ``top_n`` drugs by per-protocol rate for each outcome in a :func:`drug_outcome_summary`.

    Rates are compared as exact fractions. Long division to 36 decimal places is sufficient, because
    unequal fractions with denominators below 10^18 differ by more than 10^-36.
    """
    scale_factor = f"CAST({10**18} AS DECIMAL(19))"
    rank_window = Window.partitionBy("condition_concept_id").orderBy(
        *(
            desc(name)
            for name in (
                "whole_part",
                "high_places",
                "low_places",
                "num_persons_post_pp",
            )
        ),
        "cohort_definition_id",
    )
    return (
        summary.filter(f"num_persons_post_pp >= {min_cases:d} AND pt_pp > 0")
        .withColumn("days", F.round(col("pt_pp") * DAYS_PER_YEAR).cast("decimal(18)"))
        .selectExpr("*", f"num_persons_post_pp % days * {scale_factor} AS carried")
        .selectExpr(
            "*",
            "num_persons_post_pp div days AS whole_part",
            "carried div days AS high_places",
            f"carried % days * {scale_factor} div days AS low_places",
        )
        .withColumn("drug_rank", row_number().over(rank_window))
        .filter(f"drug_rank <= {top_n:d}")
        .selectExpr(
            "condition_concept_id AS outcome_cohort_id",
            "drug_rank",
            "cohort_definition_id AS drug_concept_id",
            "drug_cohort_definition_name AS drug_name",
            "num_persons_post_pp",
            "pt_pp",
            "ir_pp_1000pp",
        )
    )


def _build_eligible_intervals(
    observed: DataFrame,
    outcomes: DataFrame,
    washout_days: int,
    hot: dict[int, int],
    tasks: int,
) -> DataFrame:
    """Build the intervals in which new use can begin, once with a null outcome and once per outcome the person has.

    Either every person in ``observed`` is ``hot`` or none is. Each period yields four boundaries per outcome.
    Pre-aggregating them is worth a shuffle only for hot keys, where many coincide. For other keys they are
    summed within the partition that produces them.
    """
    keys = ["person_id", "outcome_cohort_id", "outcome_date"]
    # Each person's first outcome also emits their null-outcome row. People with no outcomes get it from the left join.
    person_outcomes = (
        repartition_if_needed(outcomes, 2 * tasks, "person_id")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("person_id").orderBy("outcome_cohort_id")
            ),
        )
        .selectExpr(
            "*",
            "explode(if(place = 1, array(false, true), array(true))) AS with_outcome",
        )
        .selectExpr(
            "person_id",
            *(f"if(with_outcome, {name}, NULL) AS {name}" for name in keys[1:]),
        )
    )
    # Compute coverage in a separate stage, so that no task holds both boundaries and exposures.
    intervals = salted_join(
        observed, person_outcomes, "person_id", "left", hot=hot, tasks=2 * tasks
    )
    if not hot and not needs_repartition(intervals, tasks):
        intervals = intervals.repartition(*keys)
    return compute_period_coverage(
        intervals,
        washout_days,
        keys,
        tasks,
        aggregate=bool(hot),
        summed_ends="unix_date(ends)",
        reaching_outcome="if(ends >= outcome_date, 1, 0)",
        days_past_outcome="greatest(datediff(ends, outcome_date), 0)",
    ).filter("washed_out > 0")
