"""Person-level features as of an index date, and a logistic regression trained on them."""

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from cohortlens.functions.columns import alias_columns
from cohortlens.operators.cohorts import get_onsets
from cohortlens.operators.intervals import join_on_person
from cohortlens.sources.storage import checkpoint

# Numeric features, centred so that 0 is a typical value. They are left unscaled, in years, which
# makes them almost unregularized compared with the binary traits.
_NUMERIC_FEATURES = {
    "age_from_50": "age - 50",
    "age_curve": "pow(age - 50, 2) / 50",
    "years_from_2015": "year(index_date) - 2015",
}
# Precision of the normal prior on each coefficient: a trait rarely more than doubles the odds.
_PRIOR_PRECISION = 10.0
_MOST_ITERATIONS = 500
_TOLERANCE = 1e-5
# The maximum vector length, so that vocabulary size is determined only by the data.
MAX_VOCABULARY_SIZE = 2**31 - 1


def build_person_features(
    subjects: DataFrame, exposures: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Add ``age`` and ``traits`` to rows with a unique ``person_id``, an ``index_date`` and demographics.

    ``traits`` holds categorical features: gender, and each drug started or cohort entered before the index date.
    They are derived from first ``exposures`` and onsets, so there is at most one per drug or cohort.
    """
    drug_starts = exposures.selectExpr(
        "person_id",
        "index_date AS since",
        "'drug' AS kind",
        "drug_concept_id AS trait_id",
    )
    first_events = drug_starts.union(
        get_onsets(cohort).selectExpr(
            "person_id", "onset", "'cohort'", "cohort_definition_id"
        )
    )
    prior_traits_expr = "collect_list(concat(kind, ':', trait_id))"
    return (
        join_on_person(subjects, first_events, "since < index_date", "left")
        .groupBy(subjects.columns)
        .agg(
            *alias_columns(
                traits=f"sort_array(array_append({prior_traits_expr}, concat_ws(':', 'gender', gender_concept_id)))"
            )
        )
        .selectExpr("*", "double(year(index_date)) - year_of_birth AS age")
    )


def fit_classifier(people: DataFrame, label_col: str) -> PipelineModel:
    """Fit a ridge logistic regression of a boolean column on :func:`build_person_features` output.

    Every trait is included, however rare; regularization keeps the coefficients of rare traits small.
    One neutral pseudo-observation per class keeps the fit well defined, and probabilities strictly between 0
    and 1, when the data has only one class or is empty. ``people`` is read several times.
    """
    num_rows = people.count()
    pseudo_observations = people.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)",
        "CAST(array() AS array<string>)",
        *("0D" for _ in _NUMERIC_FEATURES),
    )
    train_df = people.select(
        *alias_columns(target=f"double({label_col})"),
        "traits",
        *alias_columns(**_NUMERIC_FEATURES),
    ).union(pseudo_observations)
    vectorizer = CountVectorizer(
        inputCol="traits",
        outputCol="trait_flags",
        binary=True,
        vocabSize=MAX_VOCABULARY_SIZE,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "trait_flags"], outputCol="features"
    )
    encoder = Pipeline(stages=[vectorizer, assembler]).fit(train_df)
    regression = LogisticRegression(
        labelCol="target",
        regParam=_PRIOR_PRECISION / (num_rows + 2),
        standardization=False,
        maxIter=_MOST_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = regression.fit(
        checkpoint(encoder.transform(train_df).select("target", "features"))
    )
    if model.summary.totalIterations >= _MOST_ITERATIONS:
        warnings.warn(
            f"the model did not converge in {_MOST_ITERATIONS} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    return PipelineModel([*encoder.stages, model])


def with_predicted_probability(
    model: PipelineModel, people: DataFrame, name: str
) -> DataFrame:
    """Score :func:`build_person_features` rows with a model from :func:`fit_classifier`."""
    scored = model.transform(people.select("*", *alias_columns(**_NUMERIC_FEATURES)))
    return scored.select(
        *people.columns, vector_to_array(scored.probability)[1].alias(name)
    )
