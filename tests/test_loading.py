"""Tests for the persisted output of load and update jobs, including idempotency and failure recovery."""

from datetime import date

import pytest
from pyspark.sql.functions import assert_true, count, rand

from cohortlens.operators import changes, uploads, vocabulary
from cohortlens.plans import drugs, incidence, updates
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.schemas import COHORT_COLUMNS, PERSON_KEYS
from tests.support.compare import assert_rows_equal, assert_results_equal
from tests.support.sources import (
    make_arrow_table,
    with_row_ids,
    generate_dirty_tables,
    write_source,
)


def list_parquet_files(directory):
    return {path.name for path in directory.glob("*.parquet")}


def inject_task_failure(transformation):
    """Wrap a transformation so that its tasks fail as soon as they produce a row."""
    return lambda *dfs: transformation(*dfs).filter(
        assert_true(rand() < 0, "stopped").isNull()
    )


def test_parse_lines_assigns_first_matching_status(spark):
    # Synthetic lines, most of them deliberately corrupted.
    expected_statuses = {
        ' 007,\t"12" ,"2020-02-29",\r': "ok",
        '1,2,1900-01-01,"NA"': "ok",
        '1,999999999999999999,9999-12-31,""': "ok",
        None: "malformed",
        "": "malformed",
        "1,2,2020-01-01,,": "malformed",
        '"1,5",2,2020-01-01,': "malformed",
        "1,1234567890123456789,2020-01-01,": "bad_id",
        "1,1e3,never,": "bad_id",
        "-1,2,2020-01-01,": "bad_id",
        "1,٢,2020-01-01,": "bad_id",
        "1,2 ,2020-01-01,": "bad_id",
        '1," 2",2020-01-01,': "bad_id",
        '1,""2"",2020-01-01,': "bad_id",
        "1,2,2021-02-29,": "bad_date",
        "1,2,1899-12-31,": "bad_date",
        "1,2,2020-1-1,": "bad_date",
        "1,2,NA,NA": "bad_date",
        "1,2,2020-01-01,na": "bad_date",
        '1,2,2020-01-01,"': "bad_date",
        "1,2,2020-01-01T00,": "bad_date",
        "1,2,2020-01-02,2020-01-01": "reversed",
    }
    upload_rows = with_row_ids(
        [("a.csv", 1, "1,2,2020-01-01,")]
        + [("a.csv", 2, text) for text in expected_statuses]
    )
    parsed_df = uploads.parse_lines(
        spark.createDataFrame(make_arrow_table("cohort_upload", upload_rows))
    )
    assert dict(parsed_df.select("line_text", "status").collect()) == expected_statuses
    assert_rows_equal(
        uploads.accepted_episodes(parsed_df),
        [
            (1, 2, date(1900, 1, 1), None),
            (1, 10**18 - 1, date(9999, 12, 31), None),
            (7, 12, date(2020, 2, 29), None),
        ],
    )


def test_import_writes_valid_lines_and_quarantines_rejected_lines(
    spark, tangled, tmp_path
):
    lines_df = updates.cohort_file_import(
        spark, tangled.folder, table="mine", out_dir=tmp_path
    )
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/mine.parquet"),
        lines_df.filter("status = 'ok'").select(*COHORT_COLUMNS),
    )
    rejected_df = lines_df.filter("status <> 'ok'").select("line_id", "status")
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/quarantine/cohort_upload.parquet"),
        Cdm(spark, tangled.folder).table("cohort_upload").join(rejected_df, "line_id"),
    )


def test_refresh_recovers_from_failure_and_preserves_other_partitions(
    spark, tangled, tmp_path, monkeypatch
):
    target_path = tmp_path / "shared_cohort.parquet"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            uploads, "accepted_episodes", inject_task_failure(uploads.accepted_episodes)
        )
        updates.cohort_table_refresh(spark, tangled.folder, out_dir=tmp_path)
    assert (
        spark.read.parquet(str(target_path)).count()
        == Cdm(spark, tangled.folder).cohort.count()
    )
    files_before = list_parquet_files(target_path / "cohort_definition_id=1")

    for _ in range(2):
        refreshed_df = updates.cohort_table_refresh(
            spark, tangled.folder, out_dir=tmp_path
        )
        assert_results_equal(refreshed_df, tangled.defined("cohort_table_refresh"))
    assert list_parquet_files(target_path / "cohort_definition_id=1") == files_before


def test_upsert_recovers_from_failure_and_is_idempotent(
    spark, tangled, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            changes, "apply_changes", inject_task_failure(changes.apply_changes)
        )
        updates.observation_period_upsert(spark, tangled.folder, out_dir=tmp_path)
    for _ in range(2):
        periods_df = updates.observation_period_upsert(
            spark, tangled.folder, out_dir=tmp_path
        )
        assert_results_equal(periods_df, tangled.defined("observation_period_upsert"))
    assert_results_equal(
        Cdm(spark, f"{tmp_path}/quarantine").table("observation_period_change"),
        tangled.table(
            "FROM observation_period_change WHERE coalesce(change_type, '') NOT IN ('I', 'U', 'D')"
        ),
    )


def test_denominator_refresh_applies_change_feed_exactly_once(spark, tangled, tmp_path):
    for _ in range(2):
        diff_df = updates.denominator_refresh(spark, tangled.folder, out_dir=tmp_path)
    assert_results_equal(diff_df, tangled.defined("denominator_refresh"))
    years = {
        state: {row.index_year for row in diff_df.collect() if row[f"total_{state}"]}
        for state in ("before", "after")
    }
    assert years["before"] - years["after"] and years["after"] - years["before"]
    for version, state in enumerate(("before", "after", "after")):
        counts_df = diff_df.selectExpr(
            "index_year", "gender", "age_decile", f"total_{state} AS total_count"
        )
        snapshot_df = spark.read.parquet(
            f"{tmp_path}/population_versions/version-{version:08d}"
        )
        assert_results_equal(snapshot_df, counts_df.filter("total_count > 0"))


def test_single_cohort_rerun_overwrites_only_its_partition(spark, tangled, tmp_path):
    output_path = tmp_path / "out" / "stratified_incidence.parquet"
    incidence.stratified_incidence_all_cohorts(
        spark, tangled.folder, out_dir=output_path.parent
    )
    files_before = list_parquet_files(output_path / "cohort_definition_id=1")
    updated_source = write_source(
        tmp_path / "in", **generate_dirty_tables(seed=1) | {"cohort": [(2, 1, None)]}
    )

    incidence.stratified_incidence_all_cohorts(
        spark, updated_source, only_cohort=2, out_dir=output_path.parent
    )
    result_df = incidence.stratified_incidence_all_cohorts(
        spark, updated_source, only_cohort=3, out_dir=output_path.parent
    )

    has_cases_df = result_df.groupBy("cohort_definition_id").agg(
        count("person_count") > 0
    )
    assert_rows_equal(has_cases_df, [(-7, True), (1, True), (2, False), (9, False)])
    assert list_parquet_files(output_path / "cohort_definition_id=1") == files_before


def test_drug_outcome_screen_is_idempotent(spark, tangled, tmp_path):
    for _ in range(2):
        result_df = drugs.drug_outcome_all_cohorts(
            spark, tangled.folder, out_dir=tmp_path
        )
    assert_results_equal(result_df, tangled.defined("drug_outcome_all_cohorts"))
    partition_df = spark.read.parquet(
        f"{tmp_path}/drug_outcomes.parquet/condition_concept_id=1"
    )
    assert partition_df.count() == tangled.defined("drug_outcome_summary").num_rows


@pytest.mark.parametrize("length", [16, 17])
def test_long_relationship_chains_are_fully_traversed(spark, length):
    edges = [
        (node, node + 1, relationship)
        for node in range(length)
        for relationship in ("Is a", "Replaced by")
    ]
    relationships_df = spark.createDataFrame(
        make_arrow_table("concept_relationship", edges)
    )
    assert_rows_equal(
        vocabulary.resolve_current_codes(relationships_df),
        [(node, length, length - node) for node in range(length)],
    )
    assert_rows_equal(
        vocabulary.compute_class_closure(relationships_df),
        [
            (node, ancestor, ancestor - node)
            for node in range(length)
            for ancestor in range(node + 1, length + 1)
        ],
    )
