"""Bootstrap confidence intervals for each drug's outcome rate."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from cohortlens.functions.columns import alias_columns
from cohortlens.functions.dates import DAYS_PER_YEAR
from cohortlens.functions.rates import rate_per_1000_from_days
from cohortlens.sources.storage import repartition_across_cores


def bootstrap_rates(at_risk: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute the intention-to-treat rate and its 95% percentile bootstrap interval for each drug with a case.

    People with the same follow-up days and case flag are interchangeable, so sampling with replacement
    is a multinomial draw over those groups. A drug has at most two groups per day of follow-up, so
    the cost of resampling does not grow with its number of users.
    """

    @pandas_udf("array<double>")
    def bootstrap_ci(
        drug_ids: pd.Series,
        days: pd.Series,
        case_flags: pd.Series,
        group_sizes: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            [
                _bootstrap_percentiles(
                    np.random.default_rng([seed % 2**64, drug_id]),
                    resamples,
                    *group_arrays,
                )
                for drug_id, *group_arrays in zip(
                    drug_ids, days, case_flags, group_sizes
                )
            ]
        )

    group_counts = at_risk.groupBy("drug_concept_id", "itt_days", "itt_case").agg(
        *alias_columns(people="count(*)")
    )
    per_drug = (
        repartition_across_cores(group_counts, "drug_concept_id")
        .groupBy("drug_concept_id")
        .agg(
            *alias_columns(
                cases="sum(if(itt_case, people, 0))",
                person_days="sum(people * itt_days)",
                kinds="sort_array(collect_list(struct(itt_days, itt_case, people)))",
            )
        )
        .where("cases > 0")
    )
    return per_drug.withColumn(
        "limits",
        bootstrap_ci(
            "drug_concept_id", "kinds.itt_days", "kinds.itt_case", "kinds.people"
        ),
    ).select(
        "drug_concept_id",
        "cases",
        *alias_columns(
            rate_per_1000=rate_per_1000_from_days("cases", "person_days"),
            ci_low="limits[0]",
            ci_high="limits[1]",
        ),
    )


def _bootstrap_percentiles(
    rng: np.random.Generator,
    resamples: int,
    days: np.ndarray,
    is_case: np.ndarray,
    group_sizes: np.ndarray,
) -> np.ndarray:
    sampled_counts = rng.multinomial(
        group_sizes.sum(), group_sizes / group_sizes.sum(), size=resamples
    )
    # Every case contributes at least one day, so a resample with no person-days has no cases and gets a rate of 0.
    rates = sampled_counts[:, is_case].sum(axis=1) / np.maximum(
        sampled_counts @ days, 1
    )
    return (
        1000
        * DAYS_PER_YEAR
        * np.percentile(rates, [2.5, 97.5], method="median_unbiased")
    )
