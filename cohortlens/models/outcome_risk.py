"""The labelled population for modelling the one-year risk of a first outcome."""

from pyspark.sql import DataFrame

from cohortlens.functions.columns import alias_columns
from cohortlens.operators.cohorts import get_outcome_dates
from cohortlens.operators.strata import with_demographics

HISTORY_DAYS = 365
HORIZON_DAYS = 365
# One in this many people is held out from training for model evaluation.
HOLDOUT_MODULUS = 5


def build_outcome_labels(
    spans: DataFrame, person: DataFrame, outcome: DataFrame
) -> DataFrame:
    """Label people who are outcome-free one year into their first observation span of more than two years.

    That day is the ``index_date``, and ``label`` indicates whether outcome onset falls within the horizon.
    Everyone is observed for the full horizon, so no label is censored.
    """
    index_dates = (
        spans.filter(f"span_days > {HISTORY_DAYS + HORIZON_DAYS}")
        .groupBy("person_id")
        .agg(*alias_columns(index_date=f"min(span_start) + {HISTORY_DAYS}"))
    )
    return (
        with_demographics(index_dates, person.filter("year_of_birth IS NOT NULL"))
        .join(get_outcome_dates(outcome), "person_id", "left")
        .filter("outcome_date IS NULL OR outcome_date > index_date")
        .selectExpr(
            "* EXCEPT (outcome_date)",
            f"coalesce(outcome_date <= index_date + {HORIZON_DAYS}, false) AS label",
            f"person_id % {HOLDOUT_MODULUS} = 0 AS held_out",
        )
    )
