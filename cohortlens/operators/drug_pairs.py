"""Drug pair analyses: concomitant use and comparisons within a drug class."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, explode, sequence

from cohortlens.functions.columns import alias_columns, sum_columns
from cohortlens.functions.dates import age_decile, date_bucket
from cohortlens.functions.rates import rate_per_1000_from_days
from cohortlens.operators.cohorts import get_outcome_dates
from cohortlens.operators.exposures import USER_KEYS, get_era_intervals
from cohortlens.operators.intervals import merge_intervals
from cohortlens.operators.skew import (
    repartition_by_keys,
    hot_keys,
    lookup_join,
    needs_repartition,
    overlap_join,
    reduce_hot_keys,
    split_hot_keys,
)
from cohortlens.operators.strata import with_demographics
from cohortlens.operators.vocabulary import find_comparator_drugs
from cohortlens.sources.storage import checkpoint
from cohortlens.study import PERSISTENCE_DAYS

# Roughly the length of a typical exposure. Affects the cost of the overlap join, not its result.
_BUCKET_DAYS = 128
# The self-join is quadratic in a person's exposure count, so the hot key threshold is lower than usual.
_HOT_KEY_EXPOSURE_ROWS = 1_000
_DRUG_PAIR_COLUMNS = {
    "drug_a": "least(drug_concept_id, rival_id)",
    "drug_b": "greatest(drug_concept_id, rival_id)",
}


def build_at_risk_exposures(
    eras: DataFrame,
    spans: DataFrame,
    outcome: DataFrame,
    hot: dict[int, int],
    tasks: int = 1,
) -> DataFrame:
    """Return merged exposures clipped to each person's observed time up to onset, with an ``ends_in_onset`` flag.

    A single shuffle by person serves both merging and clipping. Eras of hot keys are pre-merged before the shuffle.
    """
    at_risk = (
        spans.join(get_outcome_dates(outcome), "person_id", "left")
        .selectExpr(
            "person_id",
            "span_start",
            "least(span_end, outcome_date) AS risk_end",
            "outcome_date",
        )
        .filter("span_start <= risk_end")
    )
    era_intervals = reduce_hot_keys(
        get_era_intervals(eras),
        "person_id",
        lambda df: merge_intervals(df, USER_KEYS, PERSISTENCE_DAYS, tasks),
    )
    exposures = merge_intervals(
        repartition_by_keys(era_intervals, tasks, "person_id"),
        USER_KEYS,
        PERSISTENCE_DAYS,
        aggregate=False,
    )
    return overlap_join(
        exposures, at_risk, ("starts", "ends"), ("span_start", "risk_end"), hot, tasks
    ).selectExpr(
        *USER_KEYS,
        "greatest(starts, span_start) AS starts",
        "least(ends, risk_end) AS ends",
        "least(ends, risk_end) <=> outcome_date AS ends_in_onset",
    )


def compute_concomitant_rates(exposed: DataFrame, tasks: int = 1) -> DataFrame:
    """Compute people, person-days, cases and rate for each drug pair that overlaps in :func:`build_at_risk_exposures`.

    When the input is repartitioned across ``tasks``, a person's exposures can be paired and counted within
    one task, so only aggregates are shuffled afterwards. Hot keys, and inputs that are not repartitioned,
    are paired by date bucket.
    """
    aggregations = {
        "people": "count(DISTINCT person_id)",
        "person_days": "sum(datediff(last_day, first_day) + 1)",
        "cases": "count_if(ends_in_onset)",
    }

    def aggregate_by_pair(overlaps: DataFrame) -> DataFrame:
        return overlaps.groupBy(*alias_columns(**_DRUG_PAIR_COLUMNS)).agg(
            *alias_columns(**aggregations)
        )

    if needs_repartition(exposed, tasks):
        regular_rows, hot_rows = split_hot_keys(
            exposed, "person_id", hot_keys(exposed, "person_id", _HOT_KEY_EXPOSURE_ROWS)
        )
        partial_totals = aggregate_by_pair(
            _find_overlaps(regular_rows, tasks, "person_id")
        ).union(aggregate_by_pair(_find_overlaps_by_date_bucket(hot_rows, tasks)))
        pair_totals = partial_totals.groupBy(*_DRUG_PAIR_COLUMNS).agg(
            *sum_columns(*aggregations)
        )
    else:
        pair_totals = aggregate_by_pair(_find_overlaps_by_date_bucket(exposed, tasks))
    return pair_totals.withColumn(
        "rate_per_1000", rate_per_1000_from_days("cases", "person_days")
    )


def compare_same_class_drugs(
    at_risk: DataFrame, person: DataFrame, classes: DataFrame
) -> DataFrame:
    """Compute the Mantel-Haenszel rate ratio, stratified by gender and age band, for each same-class drug pair.

    A user of both drugs is assigned to the one started first, and excluded on a tie. Each arm is
    therefore the drug's totals minus the users who had already started the comparator. This avoids
    duplicating person rows for comparators they never took.
    """
    stratum_keys = ["gender_concept_id", "age_decile"]
    aggregations = {
        "users": "count(*)",
        "cases": "count_if(itt_case)",
        "days": "sum(itt_days)",
    }
    users_with_demographics = with_demographics(
        at_risk, person.dropna(subset=["gender_concept_id", "year_of_birth"])
    )
    cumulative_window = Window.partitionBy("person_id", "class_concept_id").orderBy(
        "index_date"
    )
    # The window includes the current row, so each drug is also paired with itself; those pairs give its totals.
    pair_counts = checkpoint(
        lookup_join(users_with_demographics, classes, "drug_concept_id")
        .withColumn("age_decile", age_decile("year(index_date)"))
        .withColumn("started", collect_list("drug_concept_id").over(cumulative_window))
        .withColumn("rival_id", explode("started"))
        .groupBy("drug_concept_id", "rival_id", "class_concept_id", *stratum_keys)
        .agg(*alias_columns(**aggregations))
    )
    drug_totals = pair_counts.filter("drug_concept_id = rival_id").drop("rival_id")
    switcher_counts = pair_counts.withColumnsRenamed(
        {name: f"switched_{name}" for name in aggregations}
    )
    arm_aggregations = {
        f"{name}_{arm}": f"sum(if(drug_concept_id {operator} rival_id, {name} - coalesce(switched_{name}, 0), 0))"
        for name in aggregations
        for arm, operator in (("a", "<"), ("b", ">"))
    }
    return (
        find_comparator_drugs(classes)
        .join(drug_totals, ["drug_concept_id", "class_concept_id"])
        .join(
            switcher_counts,
            ["drug_concept_id", "rival_id", "class_concept_id", *stratum_keys],
            "left",
        )
        .groupBy(*alias_columns(**_DRUG_PAIR_COLUMNS), *stratum_keys)
        .agg(*alias_columns(**arm_aggregations))
        .groupBy(*_DRUG_PAIR_COLUMNS)
        .agg(
            *sum_columns(*arm_aggregations),
            *alias_columns(
                rate_ratio="""try_divide(sum(cases_a * try_divide(days_b, days_a + days_b)),
                                         sum(cases_b * try_divide(days_a, days_a + days_b)))"""
            ),
        )
        .filter("users_a > 0 AND users_b > 0")
    )


def _find_overlaps(exposed: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Self-join exposures on ``keys`` and return each overlapping pair once, with its ``first_day`` and ``last_day``.

    Both sides of the join reuse the same shuffle. The task count is doubled so that both fit in each task.
    """
    left = repartition_by_keys(exposed, 2 * tasks, *keys)
    right = left.selectExpr(
        *keys,
        "drug_concept_id AS rival_id",
        "starts AS rival_starts",
        "ends AS rival_ends",
        "ends_in_onset AS rival_ends_in_onset",
    )
    return (
        left.join(right, list(keys))
        .filter(
            "drug_concept_id < rival_id AND starts <= rival_ends AND rival_starts <= ends"
        )
        .selectExpr(
            *keys,
            "drug_concept_id",
            "rival_id",
            "greatest(starts, rival_starts) AS first_day",
            "least(ends, rival_ends) AS last_day",
            "ends_in_onset AND rival_ends_in_onset AS ends_in_onset",
        )
    )


def _find_overlaps_by_date_bucket(exposed: DataFrame, tasks: int) -> DataFrame:
    """Run :func:`_find_overlaps` per person and date bucket, keeping each overlap only in the bucket where it starts.

    Exposures that share no bucket are never compared, and a long history is distributed across many tasks.
    """
    start_bucket, end_bucket, overlap_start_bucket = (
        date_bucket(column, _BUCKET_DAYS) for column in ("starts", "ends", "first_day")
    )
    bucketed = exposed.withColumn("block", explode(sequence(start_bucket, end_bucket)))
    return _find_overlaps(bucketed, tasks, "person_id", "block").filter(
        col("block") == overlap_start_bucket
    )
