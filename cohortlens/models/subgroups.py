"""K-means clustering of cohort members into subgroups by drug use."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from cohortlens.functions.columns import alias_columns
from cohortlens.models.history import MAX_VOCABULARY_SIZE
from cohortlens.operators.exposures import USER_KEYS, filter_mapped_eras
from cohortlens.operators.skew import salted_join
from cohortlens.sources.storage import checkpoint

_MAX_RESTARTS = 5
_MOST_ITERATIONS = 300


def build_drug_profiles(cohort: DataFrame, eras: DataFrame) -> DataFrame:
    """Return a sorted array of distinct mapped ``drugs`` for each subject who has at least one."""
    subjects = cohort.selectExpr("subject_id AS person_id").distinct()
    return (
        salted_join(filter_mapped_eras(eras).select(*USER_KEYS), subjects, "person_id")
        .groupBy("person_id")
        .agg(*alias_columns(drugs="sort_array(collect_set(drug_concept_id))"))
    )


def assign_subgroups(profiles: DataFrame, num_subgroups: int, seed: int) -> DataFrame:
    """Add a ``subgroup`` column to the output of :func:`build_drug_profiles`. The input is scanned several times.

    Profiles are normalized to unit length, so clusters reflect which drugs people take rather than how many.
    """
    if profiles.isEmpty():
        return profiles.withColumn("subgroup", lit(0))
    tokenized = profiles.selectExpr("*", "CAST(drugs AS array<string>) AS tokens")
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="flags", vocabSize=MAX_VOCABULARY_SIZE
    )
    encoded = vectorizer.fit(tokenized).transform(tokenized)
    vectors = checkpoint(
        Normalizer(inputCol="flags", outputCol="features")
        .transform(encoded)
        .drop("tokens", "flags")
    )
    kmeans = KMeans(k=num_subgroups, maxIter=_MOST_ITERATIONS, predictionCol="subgroup")
    # K-means can leave a cluster empty or fail to converge, so retry with a different seed.
    for attempt in range(_MAX_RESTARTS):
        model = kmeans.setSeed(seed + attempt).fit(vectors)
        if model.summary.numIter < _MOST_ITERATIONS and all(
            model.summary.clusterSizes[: len(model.clusterCenters())]
        ):
            break
    else:
        warnings.warn(
            "no start of k-means converged with every subgroup filled",
            RuntimeWarning,
            stacklevel=2,
        )
    return model.transform(vectors).select(*profiles.columns, "subgroup")


def describe_subgroups(assignments: DataFrame, num_top_drugs: int) -> DataFrame:
    """Return each subgroup's size (``people``) and the drugs whose ``share`` most exceeds their overall share."""
    rank_window = Window.partitionBy("subgroup").orderBy(
        expr("overall_share - share"), "drug_concept_id"
    )
    total_users = F.sum("users").over(Window.partitionBy("drug_concept_id"))
    return (
        assignments.selectExpr("subgroup", "explode(drugs) AS drug_concept_id")
        .groupBy("subgroup", "drug_concept_id")
        .agg(*alias_columns(users="count(*)"))
        .join(
            assignments.groupBy("subgroup").agg(*alias_columns(people="count(*)")),
            "subgroup",
        )
        .withColumn("everybody", assignments.selectExpr("count(*)").scalar())
        .withColumns(
            {
                "share": expr("users / people"),
                "overall_share": total_users / col("everybody"),
            }
        )
        .withColumn("drug_rank", row_number().over(rank_window))
        .filter(f"drug_rank <= {num_top_drugs:d}")
        .select(
            "subgroup",
            "people",
            "drug_rank",
            "drug_concept_id",
            "users",
            "share",
            "overall_share",
        )
    )
