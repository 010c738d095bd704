"""Tests that approximate jobs match the exact results within their error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cohortlens.operators import sketches
from cohortlens.operators.incidence import stratified_incidence_by_cohort
from cohortlens.plans import approximate
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.schemas import COHORT_COLUMNS
from tests.support.plans import sum_plan_metric


@pytest.fixture(params=["tangled", "large"])
def source(request):
    return request.getfixturevalue(request.param)


def join_with_exact(approx_df, exact_pdf, join_keys):
    joined = approx_df.toPandas().merge(
        exact_pdf,
        "outer",
        join_keys,
        suffixes=("", "_exact"),
        validate="1:1",
        indicator="side",
    )
    assert (joined.side == "both").all()
    return joined


def assert_estimates_close(joined, column):
    exact = joined[f"{column}_exact"]
    abs_error = (joined[column] - exact).abs()
    assert (abs_error <= 0.05 * exact + 2).mean() >= 0.99
    assert (abs_error <= 0.15 * exact + 5).all()
    assert (joined[column][exact == 0] == 0).all()


def test_approx_stratified_incidence_shuffles_fewer_bytes_than_exact(
    spark, large, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    cdm = Cdm(spark, large.folder)
    approx_bytes, exact_bytes = (
        sum_plan_metric(
            operator(cdm.cohort, cdm.person, cdm.periods, cdm.concept),
            "Exchange",
            "shuffleBytesWritten",
        )
        for operator in (sketches.stratified_incidence, stratified_incidence_by_cohort)
    )
    assert approx_bytes < exact_bytes


def test_overlap_partition_count_scales_with_drug_and_cohort_counts(spark):
    eras_df = spark.range(1, 1000).selectExpr(
        "id AS person_id", "id AS drug_concept_id"
    )
    cohort_df = (
        spark.range(100)
        .selectExpr("id", "id", "date(NULL)", "date(NULL)")
        .toDF(*COHORT_COLUMNS)
    )
    partition_sizes = (
        sketches.estimate_drug_cohort_overlap(eras_df, cohort_df)
        .groupBy(spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert (
        partition_sizes.sum() == 99_900
        and len(partition_sizes) > 20
        and partition_sizes.max() < 12_000
    )


def test_stratified_incidence(spark, source):
    stratum_keys = ["index_year", "gender", "age_decile"]
    joined = join_with_exact(
        approximate.approx_stratified_incidence(spark, source.folder),
        source.defined("stream_stratified_incidence").to_pandas(),
        ["cohort_definition_id", *stratum_keys],
    )
    assert_estimates_close(joined, "person_count")
    assert_estimates_close(joined, "total_count")
    assert np.allclose(joined.incidence, joined.person_count / joined.total_count)
    assert joined.groupby(stratum_keys).total_count.nunique().eq(1).all()


def test_year_ranges(spark, source):
    exact_pdf = source.defined("exact_population_year_ranges").to_pandas()
    approx_df = approximate.approx_population_year_ranges(spark, source.folder)
    joined = join_with_exact(
        approx_df, exact_pdf, ["cohort_definition_id", "year_start", "year_end"]
    )
    assert_estimates_close(joined, "person_count")
    assert_estimates_close(joined, "total_count")


def test_time_to_onset(spark, source):
    exact_pdf = source.defined("exact_time_to_onset").to_pandas()
    approx_df = approximate.approx_time_to_onset(spark, source.folder)
    for row in join_with_exact(
        approx_df, exact_pdf, ["drug_concept_id", "outcome_cohort_id"]
    ).itertuples():
        assert (row.cases, row.min_days, row.max_days) == (
            len(row.days),
            row.days[0],
            row.days[-1],
        )
        quantiles = {
            0.25: row.p25_days,
            0.5: row.p50_days,
            0.75: row.p75_days,
            0.9: row.p90_days,
        }
        assert list(quantiles.values()) == sorted(quantiles.values())
        for probability, value in quantiles.items():
            ranks = np.flatnonzero(row.days == value) + 1
            assert np.abs(ranks - probability * row.cases).min() <= 0.01 * row.cases + 1


def test_drug_cohort_overlap(spark, source):
    exact_pdf = source.defined("exact_drug_cohort_overlap").to_pandas()
    approx_df = approximate.approx_drug_cohort_overlap(spark, source.folder)
    joined = join_with_exact(
        approx_df, exact_pdf, ["drug_concept_id", "cohort_definition_id"]
    )
    assert_estimates_close(joined, "drug_people")
    assert_estimates_close(joined, "cohort_people")
    max_set_size = np.maximum(joined.drug_people_exact, joined.cohort_people_exact)
    tolerance = (
        0.1 * np.sqrt(joined.people_both_exact * max_set_size)
        + 0.001 * max_set_size
        + 1
    )
    assert (
        (joined.people_both - joined.people_both_exact).abs() <= tolerance
    ).mean() >= 0.99
    assert joined.people_both.between(
        0, np.minimum(joined.drug_people, joined.cohort_people)
    ).all()
