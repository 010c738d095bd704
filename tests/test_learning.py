"""Tests for person-level models: holdout accuracy, covariate balance and persisted output."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.models import history
from cohortlens.operators.exposures import get_first_exposures
from cohortlens.operators.strata import with_demographics


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_classifier_keeps_rare_features_and_warns_on_non_convergence(
    spark, monkeypatch
):
    training_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id < 5 OR id % 10 = 0 AS label",
        "array(if(id < 5, 'drug:rare', 'drug:' || id % 7)) AS traits",
        "double(id % 77) AS age",
        "DATE'2015-01-01' AS index_date",
    )
    vectorizer, _, regression = history.fit_classifier(training_df, "label").stages
    weights = dict(
        zip(
            reversed(vectorizer.vocabulary), reversed(regression.coefficients.toArray())
        )
    )
    assert max(weights, key=weights.get) == "drug:rare"

    monkeypatch.setattr(history, "_MOST_ITERATIONS", 1)
    with pytest.warns(RuntimeWarning, match="did not converge"):
        history.fit_classifier(training_df, "label")
