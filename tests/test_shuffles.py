"""Tests that jobs partitioned by person minimize shuffles and stay correct with dirty data and skewed keys."""

import re

import pytest

from cohortlens.operators import drug_pairs, observation, skew
from cohortlens.plans import cohorts, drugs
from tests.support.compare import DuckDbSource, assert_rows_equal, assert_results_equal
from tests.support.plans import sum_plan_metric
from tests.support.sources import with_row_ids, generate_dirty_tables, write_source

parametrize_hot_keys = pytest.mark.parametrize(
    "hot", [{}, dict.fromkeys(range(1, 100, 2), 3)], ids=["even", "hot"]
)


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    """Build a synthetic dirty source with extra duplicate eras and records that have a null person ID."""
    tables = generate_dirty_tables(seed=2)
    for table_name in ("drug_era", "observation_period"):
        rows = [row[1:] for row in tables[table_name]]
        tables[table_name] = with_row_ids(
            rows + [(None, *row[1:]) for row in rows[:40]]
        )
    tables["drug_era"] += tables["drug_era"][::5]
    tables["cohort"] += [(row[0], None, *row[2:]) for row in tables["cohort"][:40]]
    return DuckDbSource(write_source(tmp_path_factory.mktemp("odd"), **tables))


@pytest.fixture(autouse=True)
def plans_of_a_large_source(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "TASK_ROWS", 300)


def get_shuffle_partition_counts(plan: str, column: str) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle in ``plan`` whose input includes ``column``."""
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(.*?, (\d+)\), ",
        plan,
    )
    return [
        int(num_partitions)
        for columns, num_partitions in shuffles
        if re.search(rf"\b{column}#", columns)
    ]


def test_merging_and_clipping_eras_uses_single_shuffle(spark, odd, stored_plans):
    drugs.concomitant_drug_outcomes(spark, odd.folder)
    assert len(get_shuffle_partition_counts(stored_plans[0], "drug_concept_id")) == 1


def test_exposures_are_shuffled_once_and_pairs_are_pre_aggregated(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    person_ids = range(2000)
    date_range = ("2010-01-01", "2010-12-31")
    eras = with_row_ids(
        [
            (person_id, drug_id, *date_range)
            for person_id in person_ids
            for drug_id in (101, 102)
        ]
    )
    source = write_source(
        tmp_path,
        drug_era=eras,
        observation_period=with_row_ids(
            [(person_id, *date_range) for person_id in person_ids]
        ),
    )
    rates_df = drugs.concomitant_drug_outcomes(spark, source)
    assert sum_plan_metric(rates_df, "Exchange", "shuffleRecordsWritten") < 1.1 * len(
        eras
    )
    assert_rows_equal(rates_df, [(101, 102, 2000, 2000 * 365, 0, 0.0)])


@parametrize_hot_keys
def test_concomitant_drug_outcomes_handles_dirty_data_and_hot_keys(
    spark, odd, monkeypatch, hot
):
    for module in (skew, drug_pairs):
        monkeypatch.setattr(module, "hot_keys", lambda *_: hot)
    assert_results_equal(
        drugs.concomitant_drug_outcomes(spark, odd.folder),
        odd.defined("concomitant_drug_outcomes"),
    )


def test_case_rules_use_single_shuffle_and_no_collect_list(spark, odd, stored_plans):
    cohorts.rule_based_cohorts(spark, odd.folder)
    assert (
        len(get_shuffle_partition_counts(stored_plans[0], "cohort_definition_id")) == 1
    )
    assert "collect_list" not in stored_plans[0]


@parametrize_hot_keys
def test_case_rules_handle_dirty_data_and_hot_keys(spark, odd, monkeypatch, hot):
    for module in (skew, observation):
        monkeypatch.setattr(module, "hot_keys", lambda *_: hot)
    assert_results_equal(
        cohorts.rule_based_cohorts(spark, odd.folder), odd.defined("rule_based_cohorts")
    )


def test_case_rules_exclude_episodes_with_null_cohort_id(spark, tmp_path):
    source = write_source(
        tmp_path,
        observation_period=[(1, 1, "2010-01-01", "2012-12-31")],
        drug_era=[(1, 1, 101, "2011-01-01")],
        cohort=[(None, 1, "2011-01-01"), (4, 1, "2011-01-01"), (4, 1, "2011-01-01")],
    )
    entries_df = cohorts.rule_based_cohorts(spark, source)
    assert_rows_equal(
        entries_df.select("definition_name", "cohort_definition_id"), [("treated", 4)]
    )


@pytest.mark.parametrize("task_rows", [300, 500_000])
def test_only_final_period_segments_are_shuffled(
    spark, odd, stored_plans, monkeypatch, task_rows
):
    monkeypatch.setattr(skew, "TASK_ROWS", task_rows)
    drugs.drug_outcome_all_cohorts(spark, odd.folder)
    assert len(get_shuffle_partition_counts(stored_plans[0], "washed_out")) == 1


@parametrize_hot_keys
def test_follow_up_aggregation_handles_dirty_data_and_hot_keys(
    spark, odd, monkeypatch, hot
):
    monkeypatch.setattr(observation, "hot_keys", lambda *_: hot)
    assert_results_equal(
        drugs.drug_outcome_all_cohorts(spark, odd.folder),
        odd.defined("drug_outcome_all_cohorts"),
    )
