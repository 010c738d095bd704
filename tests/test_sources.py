"""Tests for reading tables from files, the catalog and JDBC, and for writing results."""

import re
import threading
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortlens import JdbcConnection, JdbcSchema
from cohortlens.operators.exposures import get_first_exposures, select_new_users
from cohortlens.sources import storage
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.csv import describe_csv, build_result_name, write_csv
from cohortlens.sources.schemas import PERSON_KEYS, MissingColumnsError
from cohortlens.sources.versions import (
    BatchIdFilter,
    KeyedTable,
    RunningTotals,
    SortedLog,
    VersionedTable,
)
from tests.support.compare import assert_rows_equal, assert_results_equal
from tests.support.plans import sum_plan_metric


def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path):
    spark.range(1).selectExpr("id AS person_id", "1 AS year_of_birth").write.parquet(
        f"{tmp_path}/person.parquet"
    )
    cdm = Cdm(spark, str(tmp_path))
    for read in (cdm.table, cdm.stream):
        with pytest.raises(
            MissingColumnsError,
            match="person lacks columns: gender_concept_id, care_site_id",
        ):
            read("person")


def test_source_name_cannot_cause_path_traversal_or_glob_expansion(spark, tmp_path):
    name = build_result_name(1, "../a:b [c]*{d}", "aggregated")
    write_csv(
        spark.range(3).selectExpr("nullif(id, 1) AS rate"), f"{tmp_path}/out", name
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "1_..%2Fa%3Ab [c]*{d}_aggregated.csv"
    ]
    assert_rows_equal(
        describe_csv(spark, f"{tmp_path}/out", name, "rate"), [(name, "RATE", 3, 2.0)]
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert storage.resolve_output_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/c")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_cluster_session({}))


@pytest.fixture
def url(spark, tmp_path):
    """Return the JDBC URL of a new in-memory Derby database embedded in the test JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize(
    ("table", "ids"),
    [
        pytest.param("person", "nullif(id, 5) - 500 AS PERSON_ID", id="dense"),
        pytest.param(
            "person",
            "if(id = 0, 9223372036854775807, 10 * nullif(id, 5) - 500) AS PERSON_ID",
            id="stray",
        ),
        pytest.param(
            "person",
            "if(id < 2, (id - 1) ^ 9223372036854775807, id) AS PERSON_ID",
            id="both extremes",
        ),
        pytest.param("cohort", "if(id % 2 = 0, 7, id) AS SUBJECT_ID", id="hot person"),
    ],
)
def test_jdbc_reads_are_evenly_partitioned(spark, url, table, ids):
    df = spark.range(1000).selectExpr(
        ids, "DATE'2010-01-01' + int(nullif(id, 6)) AS COHORT_START_DATE"
    )
    df.write.jdbc(url, "clinic.records")
    schema = JdbcSchema(
        JdbcConnection(url, max_connections=8, rows_per_connection=10), "clinic"
    )
    result = schema.read(spark, table, "records")
    assert_results_equal(result.rows, df)
    assert result.size == 1000
    assert (
        max(
            size
            for _, size in result.rows.groupBy(spark_partition_id()).count().collect()
        )
        < 200
    )
    partitions = result.rows._jdf.queryExecution().analyzed().relation().parts()
    assert all(
        re.match(r"\w+_id (<|<=|>=) -?\d+", partition.whereClause())
        for partition in partitions
    )


def test_jdbc_schema_hides_password_and_rejects_sql_injection(spark):
    # Dummy password, not a real credential.
    schema = JdbcSchema(JdbcConnection("jdbc:none", {"password": "made-up"}), "cdm")
    assert "made-up" not in repr(schema)
    with pytest.raises(ValueError, match="not a plain table name"):
        schema.read(spark, "cohort", "cohort; --")


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.latest().collect() == []
    table.write(1, spark.range(1))
    (tmp_path / "version-00000002" / "_temporary").mkdir(parents=True)
    assert table.versions() == [1]
    table.write(2, spark.range(5, 6))
    assert_rows_equal(table.latest(), [(5,)])
    assert_rows_equal(table.read(table.versions()), [(0,), (5,)])


def test_keyed_table_upserts_and_deletes_across_retried_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_every=2
    )
    batches = [
        "(1, 10), (1, 11), (2, 20), (3, 30)",
        "(1, 12), (2, NULL)",
        "(3, NULL), (2, 21), (2, 22)",
    ]
    for version in (1, 2, 2, 3):
        table.upsert(
            version,
            spark.sql(f"VALUES {batches[version - 1]} AS step (key, value)"),
            deleted="value IS NULL",
        )
    assert table.snapshots.versions() == [2]
    assert_rows_equal(table.read(), [(1, 12), (2, 21), (2, 22)])
    assert_rows_equal(table.read(before=3), [(1, 12), (3, 30)])
    assert_rows_equal(
        table.read(before=2, ids=BatchIdFilter(spark.sql("SELECT 1 AS key"), "key")),
        [(1, 10), (1, 11)],
    )


def test_sorted_log_avoids_full_scan_for_small_id_filter(spark, settings, tmp_path):
    log = SortedLog(
        spark,
        str(tmp_path),
        "person_id bigint, id bigint",
        "person_id",
        compact_every=2,
    )
    for version in (1, 2, 3):
        log.append(
            version,
            spark.range(version, 600_000, 3, 2).selectExpr(
                "id * 7919 % 100000 AS person_id", "id"
            ),
        )
    assert log.snapshots.versions() == [2] and not any(
        "changes/version-00000001" in f for f in log.read().inputFiles()
    )

    settings({"spark.sql.adaptive.enabled": "false"})
    for num_people, max_rows_scanned in (
        (10, 12_000),
        (500, 600_000),
        (20_000, 600_000),
    ):
        batch_df = spark.range(1, 100_000, 100_000 // num_people).toDF("person_id")
        count_df = log.read(ids=BatchIdFilter(batch_df, "person_id")).groupBy().count()
        assert (
            sum_plan_metric(count_df, "Scan parquet", "numOutputRows")
            <= max_rows_scanned
        )
        assert count_df.collect() == [(6 * num_people,)]


def test_running_totals_drop_zero_rows_and_are_idempotent(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path), "key int", ["amount"])
    totals.update(1, spark.sql("VALUES (1, 5L), (NULL, 2L) AS step (key, amount)"))
    added_df, retracted_df = (
        spark.sql(f"VALUES {row} AS step (key, amount)")
        for row in ("(int(NULL), 1L)", "(1, 5L)")
    )
    for _ in range(2):
        assert_rows_equal(totals.update(2, added_df, retracted_df), [(None, 3)])
