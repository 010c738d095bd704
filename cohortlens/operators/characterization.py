"""Cohort characterization. ``entries`` is the output of :func:`cohortlens.operators.cohorts.get_onsets`."""

import math
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, dense_rank, expr

from cohortlens.functions.columns import alias_columns
from cohortlens.operators.exposures import (
    USER_KEYS,
    get_era_intervals,
    get_first_exposures,
)
from cohortlens.operators.intervals import join_on_person
from cohortlens.operators.observation import filter_observed
from cohortlens.operators.skew import salted_join
from cohortlens.operators.strata import aggregate_by_gender, with_demographics
from cohortlens.sources.storage import checkpoint

_COHORT_ID = "cohort_definition_id"
_BASKETS_PER_TASK = 200_000


def summarize_baseline(
    entries: DataFrame, person: DataFrame, spans: DataFrame, concept: DataFrame
) -> DataFrame:
    """Summarize age at entry and observed days before and after entry, by cohort and gender.

    Quantiles are exact. They are computed from a histogram whose size is bounded by the number of
    distinct ages or day counts, which avoids sorting the members of each group.
    """
    member_measures = join_on_person(
        with_demographics(entries, person, "left"),
        spans,
        "onset BETWEEN span_start AND span_end",
        "left",
    ).selectExpr(
        _COHORT_ID,
        "gender_concept_id",
        "year(onset) - year_of_birth AS age",
        "datediff(onset, span_start) AS days_before",
        "datediff(span_end, onset) AS days_after",
    )
    unpivoted = member_measures.unpivot(
        [_COHORT_ID, "gender_concept_id"], None, "measure", "value"
    )
    histogram = aggregate_by_gender(
        unpivoted,
        concept,
        [_COHORT_ID, "measure", "value"],
        "left",
        people="count(*)",
        known="count(value)",
    )
    measure_window = Window.partitionBy(_COHORT_ID, "gender", "measure")

    def quantile_sql(measure: str, percent: int) -> str:
        return f"min(if(measure = '{measure}' AND 100 * known_so_far >= {percent} * all_known, value, NULL))"

    def sum_sql(measure: str, expression: str) -> str:
        return f"sum(if(measure = '{measure}', {expression}, 0))"

    return (
        histogram.withColumns(
            {
                "known_so_far": F.sum("known").over(measure_window.orderBy("value")),
                "all_known": F.sum("known").over(measure_window),
            }
        )
        .groupBy(_COHORT_ID, "gender")
        .agg(
            *alias_columns(
                people=sum_sql("age", "people"),
                age_mean=f"try_divide({sum_sql('age', 'known * value')}, {sum_sql('age', 'known')})",
                age_p25=quantile_sql("age", 25),
                age_median=quantile_sql("age", 50),
                age_p75=quantile_sql("age", 75),
                observed_people=sum_sql("days_before", "known"),
                median_days_before=quantile_sql("days_before", 50),
                median_days_after=quantile_sql("days_after", 50),
            )
        )
    )


def compute_cohort_overlap(entries: DataFrame) -> DataFrame:
    """Count the shared members of each overlapping cohort pair, broken down by which cohort they entered first.

    People are first aggregated by membership history: their cohorts, each ranked by entry date.
    Cohort pairs are then generated per distinct history rather than per person.
    """
    histories = (
        entries.withColumn(
            "place", dense_rank().over(Window.partitionBy("person_id").orderBy("onset"))
        )
        .groupBy("person_id")
        .agg(
            *alias_columns(
                history=f"sort_array(collect_list(struct({_COHORT_ID} AS id, place)))"
            )
        )
        .groupBy("history")
        .agg(*alias_columns(people="count(*)"))
    )
    overlap_counts = (
        histories.selectExpr("*", "posexplode(history) AS (skipped, a)")
        .selectExpr(
            "people", "a", "explode(slice(history, skipped + 2, size(history))) AS b"
        )
        .groupBy(*alias_columns(cohort_a="a.id", cohort_b="b.id"))
        .agg(
            *alias_columns(
                people_both="sum(people)",
                a_first="sum(if(a.place < b.place, people, 0))",
                b_first="sum(if(a.place > b.place, people, 0))",
                same_day="sum(if(a.place = b.place, people, 0))",
            )
        )
    )
    cohort_sizes = _count_cohort_members(entries)
    return (
        overlap_counts.join(cohort_sizes.toDF("cohort_a", "people_a"), "cohort_a")
        .join(cohort_sizes.toDF("cohort_b", "people_b"), "cohort_b")
        .selectExpr(
            "cohort_a",
            "cohort_b",
            "people_a",
            "people_b",
            "people_both",
            "a_first",
            "b_first",
            "same_day",
            "people_both / (people_a + people_b - people_both) AS jaccard",
        )
    )


def compute_drug_use_by_window(
    entries: DataFrame, eras: DataFrame, windows: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Compute the share of each cohort exposed to each drug in named windows, given as day offsets from entry."""
    overlap_conditions = [
        f"starts <= onset + {last_day:d} AND ends >= onset + {first_day:d}"
        for first_day, last_day in windows.values()
    ]
    user_counts = (
        salted_join(
            get_era_intervals(eras),
            entries,
            "person_id",
            condition=" OR ".join(overlap_conditions),
        )
        .groupBy(_COHORT_ID, *USER_KEYS)
        .agg(
            *(
                expr(f"bool_or({condition})").alias(name)
                for name, condition in zip(windows, overlap_conditions)
            )
        )
        .groupBy(_COHORT_ID, "drug_concept_id")
        .agg(*(count_if(name).alias(name) for name in windows))
        .unpivot([_COHORT_ID, "drug_concept_id"], None, "time_window", "users")
        .filter("users > 0")
    )
    return user_counts.join(_count_cohort_members(entries), _COHORT_ID).selectExpr(
        "*", "users / members AS share"
    )


def compute_treatment_pathways(
    entries: DataFrame,
    eras: DataFrame,
    spans: DataFrame,
    followup_days: int,
    tasks: int = 1,
) -> DataFrame:
    """Count the sequences of first-ever drug exposures among members observed for ``followup_days`` after entry."""
    followup_end = f"onset + {followup_days:d}"
    observed_entries = filter_observed(entries, spans, "onset", followup_end)
    new_drug_sql = "if(index_date IS NULL, NULL, struct(index_date, drug_concept_id))"
    return (
        join_on_person(
            observed_entries,
            get_first_exposures(eras, tasks),
            f"index_date BETWEEN onset AND {followup_end}",
            "left",
        )
        .groupBy(_COHORT_ID, "person_id")
        .agg(
            *alias_columns(
                pathway=f"sort_array(collect_list({new_drug_sql})).drug_concept_id"
            )
        )
        .groupBy(_COHORT_ID, "pathway")
        .agg(*alias_columns(people="count(*)"))
        .join(_count_cohort_members(observed_entries), _COHORT_ID)
        .selectExpr(_COHORT_ID, "pathway", "people", "people / members AS share")
    )


def frequent_drug_sets(
    entries: DataFrame,
    eras: DataFrame,
    lookback_days: int,
    min_people: int,
    support_denominator: int,
) -> DataFrame:
    """Mine frequent itemsets, of any size, of drugs that one cohort's members start in the ``lookback_days`` before entry.

    An itemset must occur for at least ``min_people`` members and have support of at least ``1 / support_denominator``.
    """
    prior_eras = salted_join(
        get_era_intervals(eras),
        entries,
        "person_id",
        "left_semi",
        f"starts BETWEEN onset - {lookback_days:d} AND onset - 1",
    )
    baskets = checkpoint(
        prior_eras.select(*USER_KEYS)
        .unionByName(entries.select("person_id"), allowMissingColumns=True)
        .groupBy("person_id")
        .agg(*alias_columns(drugs="collect_set(drug_concept_id)"))
        .select("drugs")
    )
    num_members = baskets.count()
    min_count = max(min_people, math.ceil(num_members / support_denominator), 1)
    # FP-growth converts minSupport back to a count; subtracting 0.5 guards against rounding error.
    fp_growth = FPGrowth(
        itemsCol="drugs",
        minSupport=(min_count - 0.5) / max(num_members, min_count),
        numPartitions=max(
            num_members // _BASKETS_PER_TASK,
            baskets.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"freq >= {min_count}")
        .selectExpr(
            "sort_array(items) AS drugs", "size(items) AS set_size", "freq AS people"
        )
        .selectExpr("*", f"try_divide(people, {num_members}) AS support")
    )


def _count_cohort_members(entries: DataFrame) -> DataFrame:
    return entries.groupBy(_COHORT_ID).agg(*alias_columns(members="count(onset)"))
