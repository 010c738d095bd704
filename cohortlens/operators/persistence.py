"""Treatment persistence among new users of a drug."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_date

from cohortlens.functions.columns import alias_columns
from cohortlens.operators.exposures import (
    USER_KEYS,
    get_era_intervals,
    select_new_users,
)
from cohortlens.operators.intervals import merge_intervals
from cohortlens.operators.observation import filter_observed
from cohortlens.operators.skew import broadcast_if_small
from cohortlens.study import PERSISTENCE_DAYS


def compute_persistence(
    eras: DataFrame,
    periods: DataFrame,
    spans: DataFrame,
    drug_classes: DataFrame,
    follow_up_days: int,
    tasks: int = 1,
) -> DataFrame:
    """Count each drug's new users by persistence status, among those observed for ``follow_up_days`` after index.

    Each user gets the first status that applies: persistent (the first exposure covers the follow-up),
    switched (started another drug in the same class), restarted (resumed the same drug) or stopped.
    ``eras`` is scanned once.
    """
    follow_up_end = f"index_date + {follow_up_days:d}"
    exposure_summaries = (
        merge_intervals(get_era_intervals(eras), USER_KEYS, PERSISTENCE_DAYS, tasks)
        .withColumn("index_date", F.min("starts").over(Window.partitionBy(*USER_KEYS)))
        .filter(f"starts <= {follow_up_end}")
        .groupBy(*USER_KEYS, "index_date")
        .agg(
            *alias_columns(
                stayed=f"min(ends) >= {follow_up_end}",
                resumed="count(*) > 1",
                covered_days=f"sum(datediff(least(ends, {follow_up_end}), starts) + 1) - 1",
            )
        )
    )
    class_window = Window.partitionBy("person_id", "class_concept_id").orderBy(
        unix_date("index_date")
    )
    with_switch_flag = (
        exposure_summaries.join(
            broadcast_if_small(drug_classes), "drug_concept_id", "left"
        )
        .repartition("person_id")
        .withColumn(
            "rivals_begun",
            count("class_concept_id").over(
                class_window.rangeBetween(1, follow_up_days)
            ),
        )
        .groupBy(exposure_summaries.columns)
        .agg(*alias_columns(changed="max(rivals_begun) > 0"))
    )
    return (
        filter_observed(
            select_new_users(with_switch_flag, periods),
            spans,
            "index_date",
            follow_up_end,
        )
        .groupBy("drug_concept_id")
        .agg(
            *alias_columns(
                users="count(*)",
                persistent="count_if(stayed)",
                switched="count_if(changed AND NOT stayed)",
                restarted="count_if(resumed AND NOT (stayed OR changed))",
                stopped="count_if(NOT (stayed OR changed OR resumed))",
                covered_share=f"avg(covered_days) / {follow_up_days:d}",
            )
        )
    )
