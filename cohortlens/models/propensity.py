"""Propensity score weighting to balance the new users of two drugs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, struct

from cohortlens.functions.columns import alias_columns
from cohortlens.models.history import (
    build_person_features,
    fit_classifier,
    with_predicted_probability,
)
from cohortlens.operators.exposures import USER_KEYS, select_new_users
from cohortlens.operators.strata import with_demographics
from cohortlens.sources.storage import checkpoint

# Propensity scores are clipped this far from 0 and 1 so that every person has a nonzero weight.
_PROPENSITY_EPSILON = 1e-9


def build_treatment_arms(
    exposures: DataFrame, periods: DataFrame, person: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Build features for new users of the most commonly started drug (``treated``) and of the second most common.

    A user of both is assigned to the drug started first, and excluded on a tie. The two drugs are left
    out of the traits. The result is empty if there are fewer than two drugs.
    """
    new_users = checkpoint(
        select_new_users(exposures, periods).select(*USER_KEYS, "index_date")
    )
    ranked_drugs = (
        new_users.groupBy("drug_concept_id")
        .count()
        .orderBy(desc("count"), "drug_concept_id")
    )
    top_drug_ids = [row.drug_concept_id for row in ranked_drugs.take(2)]
    target, comparator = top_drug_ids if len(top_drug_ids) == 2 else ("NULL", "NULL")
    arms = (
        new_users.filter(f"drug_concept_id IN ({target}, {comparator})")
        .groupBy("person_id")
        .agg(
            *alias_columns(
                index_date="min(index_date)",
                treated=f"min_by(drug_concept_id, index_date) = {target}",
                tied="count(*) > 1 AND min(index_date) = max(index_date)",
            )
        )
        .filter("NOT tied")
        .drop("tied")
    )
    other_exposures = exposures.filter(~col("drug_concept_id").isin(top_drug_ids))
    return build_person_features(
        with_demographics(arms, person.filter("year_of_birth IS NOT NULL")),
        other_exposures,
        cohort,
    )


def add_overlap_weights(arms: DataFrame) -> DataFrame:
    """Add the fitted ``propensity`` score and the overlap ``weight``, the probability of being in the opposite arm."""
    return (
        with_predicted_probability(fit_classifier(arms, "treated"), arms, "propensity")
        .withColumn(
            "propensity",
            expr(
                f"least(greatest(propensity, {_PROPENSITY_EPSILON}D), 1 - {_PROPENSITY_EPSILON}D)"
            ),
        )
        .selectExpr("*", "if(treated, 1 - propensity, propensity) AS weight")
    )


def compute_covariate_balance(weighted: DataFrame) -> DataFrame:
    """Compute each feature's mean per arm and the standardized mean difference, before and after weighting."""
    weight_exprs = {
        f"{arm}_{stage}": f"if({arm_condition}, {weight}, 0D)"
        for stage, weight in (("before", "1D"), ("after", "weight"))
        for arm, arm_condition in (
            ("treated", "treated"),
            ("comparator", "NOT treated"),
        )
    }
    arm_sizes = weighted.agg(
        struct(
            *alias_columns(
                **{name: f"sum({weight})" for name, weight in weight_exprs.items()}
            )
        )
    )
    # Traits are sparse: an absent trait has no row and contributes 0 to every sum.
    features_expr = """concat(array(struct('age' AS feature, age AS value),
                             struct('index_year' AS feature, double(year(index_date)) AS value)),
                       transform(traits, trait -> struct(trait AS feature, 1D AS value)))"""
    mean_squares = """try_divide(treated_squares, size.treated_before)
                      + try_divide(comparator_squares, size.comparator_before)"""
    pooled_variance = "greatest(mean_squares - pow(treated_before, 2) - pow(comparator_before, 2), 0) / 2"
    return (
        weighted.selectExpr("treated", "weight", f"inline({features_expr})")
        .groupBy("feature")
        .agg(
            *alias_columns(
                **{
                    name: f"sum(value * {weight})"
                    for name, weight in weight_exprs.items()
                },
                treated_squares=f"sum(value * value * {weight_exprs['treated_before']})",
                comparator_squares=f"sum(value * value * {weight_exprs['comparator_before']})",
            )
        )
        .withColumn("size", arm_sizes.scalar())
        .selectExpr(
            "feature",
            *(f"try_divide({name}, size.{name}) AS {name}" for name in weight_exprs),
            f"{mean_squares} AS mean_squares",
        )
        .selectExpr("*", f"sqrt({pooled_variance}) AS sd")
        .selectExpr(
            "feature",
            *weight_exprs,
            "try_divide(treated_before - comparator_before, sd) AS difference_before",
            "try_divide(treated_after - comparator_after, sd) AS difference_after",
        )
    )
