"""Tests that streaming jobs match batch results after every run, in any arrival order, and recover from failures."""

import os
import random
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from cohortlens.jobs import discover_jobs
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.versions import VersionedTable
from cohortlens.streaming.drugs import (
    stream_drug_outcome_summary,
    stream_new_user_cohort,
)
from cohortlens.streaming.episodes import stream_cohort_eras
from tests.support.compare import DuckDbSource, assert_rows_equal, assert_results_equal
from tests.support.sources import add_file, generate_dirty_tables, write_source

# Maps each job to its streaming input tables and the last table written in each micro-batch.
STREAMS = {
    "stream_stratified_incidence": (["cohort"], "incidence"),
    "stream_first_outcome": (["cohort"], "registry/changes"),
    "stream_reporting_lag": (["cohort"], "counts"),
    "stream_cohort_eras": (["cohort"], "spells/changes"),
    "stream_new_user_cohort": (["drug_era"], "cohort/changes"),
    "stream_drug_outcome_summary": (["drug_era", "cohort"], "summary"),
    "stream_on_drug_alerts": (["drug_era", "cohort"], "alerts/changes"),
    "stream_observed_person_time": (["observation_period_change"], "totals"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_resumes_after_failure_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch, stored_plans, name
):
    input_tables, last_table = STREAMS[name]
    tables = generate_dirty_tables(seed=2)
    shuffled_tables = {
        table: random.Random(0).sample(tables[table], len(tables[table]))
        for table in input_tables
    }
    source = write_source(
        tmp_path / "in",
        **tables | {table: rows[0::3] for table, rows in shuffled_tables.items()},
    )

    def run_job():
        return discover_jobs()[name](
            spark, source, files_per_batch=1, out_dir=tmp_path / "out"
        )

    assert_results_equal(run_job(), DuckDbSource(source).defined(name))

    stored_plans.clear()
    for table, rows in shuffled_tables.items():
        add_file(source, table, rows[1::3])
        add_file(source, table, rows[2::3] + rows[:40])
    original_write = VersionedTable.write

    def write_then_fail(table, *args):
        result = original_write(table, *args)
        if table.path.endswith(f"{name}/{last_table}"):
            raise RuntimeError("stopped before the batch was committed")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(VersionedTable, "write", write_then_fail)
        run_job()

    assert_results_equal(run_job(), DuckDbSource(source).defined(name))
    assert not any(
        "/observation_period.parquet" in plan or "/person.parquet" in plan
        for plan in stored_plans
    )
    assert spark.streams.active == []
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("job", [stream_new_user_cohort, stream_drug_outcome_summary])
def test_late_arriving_earlier_era_permanently_retracts_new_user(spark, tmp_path, job):
    source = write_source(
        tmp_path / "in",
        observation_period=[(1, 1, "2010-01-01", "2015-01-01")],
        drug_era=[(1, 1, 101, "2012-01-01", "2012-02-01")],
        cohort=[(1, 1, "2014-01-01")],
        concept=[(101, "drug")],
    )
    assert job(spark, source, out_dir=tmp_path).count() == 1
    add_file(source, "drug_era", [(2, 1, 101, "2010-06-01", "2010-07-01")])
    assert job(spark, source, out_dir=tmp_path).count() == 0
    add_file(source, "drug_era", [(3, 1, 101, "2011-06-01", "2011-07-01")])
    assert job(spark, source, out_dir=tmp_path).count() == 0


def test_reads_single_file_and_partitioned_directory(spark, tiny, tmp_path):
    Cdm(spark, tiny.folder).cohort.write.partitionBy("cohort_definition_id").parquet(
        f"{tmp_path}/cohort.parquet"
    )
    for source in (tiny.folder, str(tmp_path)):
        assert_results_equal(
            stream_cohort_eras(spark, source), tiny.defined("stream_cohort_eras")
        )


def test_backfilled_episode_merges_two_cohort_eras(spark, tmp_path):
    source = write_source(
        tmp_path / "in", cohort=[(1, 1, "2020-01-01"), (1, 1, "2020-03-01")]
    )
    assert stream_cohort_eras(spark, source, out_dir=tmp_path).count() == 2
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        add_file(source, "cohort", [(1, 1, "2020-01-31")]), (one_year_ago, one_year_ago)
    )
    for _ in range(2):
        eras_df = stream_cohort_eras(spark, source, out_dir=tmp_path)
        assert_rows_equal(eras_df, [(1, 1, date(2020, 1, 1), date(2020, 3, 1), 3)])
