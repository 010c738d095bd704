"""Declared schemas of the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

TABLE_SCHEMAS = {
    "person": {
        "person_id": "bigint",
        "gender_concept_id": "bigint",
        "year_of_birth": "int",
        "care_site_id": "bigint",
    },
    "observation_period": {
        "observation_period_id": "bigint",
        "person_id": "bigint",
        "observation_period_start_date": "date",
        "observation_period_end_date": "date",
    },
    "drug_era": {
        "drug_era_id": "bigint",
        "person_id": "bigint",
        "drug_concept_id": "bigint",
        "drug_era_start_date": "date",
        "drug_era_end_date": "date",
        "drug_exposure_count": "int",
        "loaded_at": "timestamp",
    },
    "cohort": {
        "cohort_definition_id": "bigint",
        "subject_id": "bigint",
        "cohort_start_date": "date",
        "cohort_end_date": "date",
        "loaded_at": "timestamp",
    },
    "cohort_upload": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "observation_period_change": {
        "change_id": "bigint",
        "change_type": "string",
        "observation_period_id": "bigint",
        "person_id": "bigint",
        "observation_period_start_date": "date",
        "observation_period_end_date": "date",
        "changed_at": "timestamp",
        "loaded_at": "timestamp",
    },
    "concept": {
        "concept_id": "bigint",
        "concept_name": "string",
        "domain_id": "string",
        "concept_class_id": "string",
        "invalid_reason": "string",
    },
    "concept_relationship": {
        "concept_id_1": "bigint",
        "concept_id_2": "bigint",
        "relationship_id": "string",
        "invalid_reason": "string",
    },
    "negative_control": {
        "negative_control_id": "bigint",
        "drug_concept_id": "bigint",
        "outcome_cohort_id": "bigint",
        "invalid_reason": "string",
    },
    "cdm_source": {
        "cdm_source_name": "string",
        "source_release_date": "date",
    },
}

# The person id column of each patient-level table.
PERSON_KEYS = {
    "person": "person_id",
    "observation_period": "person_id",
    "drug_era": "person_id",
    "cohort": "subject_id",
}

# Any table with these four columns can serve as the cohort table.
COHORT_COLUMNS = (
    "cohort_definition_id",
    "subject_id",
    "cohort_start_date",
    "cohort_end_date",
)
# Columns that the analyses require from the other patient tables.
PERSON_COLUMNS = ("person_id", "gender_concept_id", "year_of_birth")
PERIOD_COLUMNS = (
    "person_id",
    "observation_period_start_date",
    "observation_period_end_date",
)
ERA_COLUMNS = (
    "person_id",
    "drug_concept_id",
    "drug_era_start_date",
    "drug_era_end_date",
)


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def get_schema_ddl(table: str, columns: Sequence[str] = ()) -> str:
    """Return the DDL schema string for the given columns of a table, defaulting to all declared columns."""
    return ", ".join(
        f"{name} {TABLE_SCHEMAS[table][name]}"
        for name in columns or TABLE_SCHEMAS[table]
    )


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select the given columns, defaulting to all declared columns, and cast them to their declared types.

    Missing columns are checked explicitly because a reader with a supplied schema fills them with
    nulls, which the analyses would treat as missing dates rather than as invalid input.
    """
    column_types = TABLE_SCHEMAS[table]
    required_columns = columns or list(column_types)
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"table {table} lacks columns: {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST({name} AS {column_types[name]}) AS {name}"
            for name in required_columns
        )
    )
