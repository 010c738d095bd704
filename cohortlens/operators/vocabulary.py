"""Concept name lookups, the drug class hierarchy and remapping of retired drug codes.

Both graph traversals double the path length on each iteration, so a chain of n edges takes O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull

from cohortlens.functions.columns import alias_columns
from cohortlens.operators.skew import lookup_join
from cohortlens.sources.storage import checkpoint


def with_concept_name(
    df: DataFrame,
    concept: DataFrame,
    id_column: str,
    name_column: str,
    how: str = "inner",
) -> DataFrame:
    """Add the concept name for ``id_column``. By default, rows with no matching concept are dropped."""
    return df.join(
        concept.selectExpr(
            f"concept_id AS {id_column}", f"concept_name AS {name_column}"
        ),
        id_column,
        how,
    )


def get_active_edges(relationships: DataFrame, relationship_id: str) -> DataFrame:
    """Return the valid relationships of one type as ``origin`` to ``target`` edges. May contain duplicates."""
    return relationships.filter(
        (col("relationship_id") == relationship_id) & isnull("invalid_reason")
    ).selectExpr("concept_id_1 AS origin", "concept_id_2 AS target")


def get_direct_classes(drugs: DataFrame, relationships: DataFrame) -> DataFrame:
    """Pair each ``drug_concept_id`` in ``drugs`` with each of its direct parents, as ``class_concept_id``."""
    parents = get_active_edges(relationships, "Is a").toDF(
        "drug_concept_id", "class_concept_id"
    )
    return parents.join(drugs, "drug_concept_id", "left_semi").distinct()


def find_comparator_drugs(classes: DataFrame) -> DataFrame:
    """Pair drugs that share a class in :func:`get_direct_classes`, as ``rival_id``, with their smallest shared class ID."""
    return (
        classes.join(
            classes.withColumnRenamed("drug_concept_id", "rival_id"), "class_concept_id"
        )
        .filter("drug_concept_id <> rival_id")
        .groupBy("drug_concept_id", "rival_id")
        .agg(*alias_columns(class_concept_id="min(class_concept_id)"))
    )


def compute_class_closure(relationships: DataFrame) -> DataFrame:
    """Compute the transitive closure: the minimum ``levels`` from each ``origin`` to each ancestor ``target`` except itself."""
    paths = checkpoint(
        get_active_edges(relationships, "Is a")
        .filter("origin <> target")
        .distinct()
        .selectExpr("*", "1 AS levels")
    )
    depth = 1
    # Any shortest path longer than `depth` starts with a shortest path of exactly that length.
    while not (frontier := paths.filter(f"levels = {depth}")).isEmpty():
        extended_paths = (
            frontier.selectExpr("origin", "target AS via")
            .join(paths.withColumnRenamed("origin", "via"), "via")
            .filter("origin <> target")
            .selectExpr("origin", "target", f"levels + {depth} AS levels")
        )
        paths = checkpoint(
            paths.union(extended_paths)
            .groupBy("origin", "target")
            .agg(*alias_columns(levels="min(levels)"))
        )
        depth *= 2
    return paths


def get_drug_ancestors(drugs: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return all ancestors of each distinct ``drug_concept_id``, including the drug itself at level 0."""
    ancestors = compute_class_closure(relationships).toDF(
        "drug_concept_id", "ancestor_concept_id", "min_levels"
    )
    self_pairs = drugs.selectExpr(
        "drug_concept_id", "drug_concept_id AS ancestor_concept_id", "0 AS min_levels"
    )
    return self_pairs.unionByName(ancestors.join(drugs, "drug_concept_id", "left_semi"))


def resolve_current_codes(relationships: DataFrame) -> DataFrame:
    """Resolve each retired ``drug_concept_id`` to its ``current_concept_id`` and the number of ``hops`` to it.

    If a code has several successors, the smallest ID is used. Both columns are null if the chain reaches a cycle.
    """
    successors = (
        get_active_edges(relationships, "Replaced by")
        .groupBy("origin")
        .agg(*alias_columns(target="min(target)"))
    )
    paths = checkpoint(
        successors.join(
            successors.selectExpr("origin AS target", "true AS retired"),
            "target",
            "left",
        ).selectExpr("origin", "target", "1 AS hops", "retired IS NULL AS arrived")
    )
    depth = 1
    # Any longer terminating chain has a suffix of exactly `depth` hops. If none exists, all unresolved chains reach a cycle.
    while not paths.filter(f"arrived AND hops = {depth}").isEmpty():
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_arrived")
        paths = checkpoint(
            paths.join(next_paths, "target", "left").selectExpr(
                "origin",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        depth *= 2
    return paths.selectExpr(
        "origin AS drug_concept_id",
        "if(arrived, target, NULL) AS current_concept_id",
        "if(arrived, hops, NULL) AS hops",
    )


def summarize_remapping(eras: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Count eras per drug ID and add its :func:`resolve_current_codes` mapping. Non-retired IDs map to themselves."""
    return (
        eras.groupBy("drug_concept_id")
        .agg(*alias_columns(era_rows="count(*)"))
        .join(
            code_mapping.selectExpr("*", "true AS retired"), "drug_concept_id", "left"
        )
        .selectExpr(
            "drug_concept_id",
            "if(retired, current_concept_id, drug_concept_id) AS current_concept_id",
            "if(retired, hops, 0) AS hops",
            "era_rows",
        )
    )


def remap_eras(eras: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Replace each era's drug ID with the current one. Unmapped IDs and IDs that lead to a cycle are unchanged."""
    return (
        lookup_join(eras, code_mapping, "drug_concept_id", "left")
        .withColumn(
            "drug_concept_id", coalesce("current_concept_id", "drug_concept_id")
        )
        .select(eras.columns)
    )
