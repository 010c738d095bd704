"""Tests for parsing case definitions and using the resulting cohort tables as analysis input."""

import pytest

from cohortlens import Source
from cohortlens.operators.case_rules import CaseDefinition
from cohortlens.plans import cohorts, drugs
from tests.support.compare import assert_results_equal


def test_definitions_round_trip_through_str_and_parse():
    assert (
        tuple(
            CaseDefinition.parse(str(definition))
            for definition in cohorts.CASE_DEFINITIONS
        )
        == cohorts.CASE_DEFINITIONS
    )


@pytest.mark.parametrize(
    "text", ["../up=era:0:1", "name=visit:0:1", "name=era:2:1", "name=era"]
)
def test_parse_rejects_invalid_definitions(text):
    with pytest.raises(ValueError):
        CaseDefinition.parse(text)


def test_rerun_overwrites_named_cohort_table_used_by_analyses(spark, tangled, tmp_path):
    for text in ("mine=", "mine=era:0:30"):
        cohorts.rule_based_cohorts(
            spark,
            tangled.folder,
            definitions=[CaseDefinition.parse(text)],
            out_dir=tmp_path,
        )
    first_outcomes_df = drugs.first_outcome(
        spark, Source(tangled.folder, str(tmp_path), "mine")
    )
    expected_sql = """SELECT subject_id AS person_id, cohort_definition_id AS condition_concept_id,
                        cohort_start_date AS condition_start_date
                 FROM rule_based_cohorts WHERE definition_name = 'treated'"""
    assert_results_equal(
        first_outcomes_df, tangled.table(expected_sql, "rule_based_cohorts")
    )
