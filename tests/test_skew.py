"""Tests that salting hot keys preserves results, and that scans use predicate pushdown and column pruning."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import count_distinct

from cohortlens import YearRange
from cohortlens.jobs import discover_jobs
from cohortlens.operators import followup, observation, skew, strata
from cohortlens.plans import drugs, incidence
from cohortlens.sources.cdm import Cdm
from tests.support.compare import DuckDbSource, assert_rows_equal, assert_results_equal
from tests.support.plans import get_formatted_plan
from tests.support.sources import with_row_ids, generate_dirty_tables, write_source


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates with key 7 and some keys are null."""
    return spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 1000, 1)) AS key"
    )


def test_salts_only_hot_key_even_when_rows_are_duplicates(lopsided):
    hot_keys = skew.hot_keys(lopsided, "key")
    assert list(hot_keys) == [7]
    salt_counts_df = (
        lopsided.withColumn("salt", skew.salt(lopsided, "key", hot_keys))
        .groupBy("key")
        .agg(count_distinct("salt"))
    )
    assert {key for key, count in salt_counts_df.collect() if count > 1} == {7}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(30).selectExpr("id % 10 AS key", "id AS value")
    salted_df = skew.salted_join(lopsided, lookup_df, "key", how, "value > 8")
    unsalted_df = lopsided.join(lookup_df.filter("value > 8"), "key", how)
    assert_results_equal(
        *(df.groupBy(df.columns).count() for df in (salted_df, unsalted_df))
    )


def test_salted_join_uses_same_partition_count_on_both_sides(spark, lopsided, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = skew.salted_join(lopsided, spark.range(10).toDF("key"), "key", tasks=23)
    assert (
        get_max_shuffle_partitions([get_formatted_plan(joined_df)], "key")
        == get_max_shuffle_partitions([get_formatted_plan(joined_df)], "lookup_key")
        == 23
    )
    assert joined_df.count() == lopsided.filter("key < 10").count()


@pytest.mark.parametrize(
    ("size", "strategy"), [(10, "BroadcastHashJoin"), (11, "row_salt")]
)
def test_lookup_is_broadcast_only_within_row_threshold(
    spark, lopsided, settings, monkeypatch, size, strategy
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    joined_df = skew.lookup_join(lopsided, spark.range(size).toDF("key"), "key")
    assert [
        name
        for name in ("BroadcastHashJoin", "row_salt")
        if name in get_formatted_plan(joined_df)
    ] == [strategy]
    assert joined_df.count() == lopsided.filter(lopsided.key < size).count()


def test_row_numbers_are_consecutive_across_slices_of_a_group(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS side", "id div 17 AS slice")
    numbered_df = skew.add_row_numbers(df, ["side"], ["slice"], ["id"]).select(
        "id", "position", "group_size"
    )
    assert_rows_equal(
        numbered_df, [(row_id, row_id // 2, 100) for row_id in range(200)]
    )


@pytest.fixture(scope="module")
def hot_person(tmp_path_factory):
    """Return the dirty source with one person's eras and periods duplicated under new IDs to create a hot key."""
    tables = generate_dirty_tables(seed=1)
    for table, target_count in (
        ("drug_era", 3 * skew.HOT_KEY_ROW_THRESHOLD),
        ("observation_period", 4000),
    ):
        rows = [row[1:] for row in tables[table]]
        hot_rows = [row for row in rows if row[0] == 1]
        tables[table] = with_row_ids(rows + hot_rows * (target_count // len(hot_rows)))
    return DuckDbSource(write_source(tmp_path_factory.mktemp("hot"), **tables))


@pytest.mark.parametrize(
    "name",
    [
        "new_user_cohort",
        "cohort_drug_use_windows",
        "frequent_drug_sets",
        "stream_on_drug_alerts",
    ],
)
def test_jobs_joining_raw_rows_salt_hot_person_id(
    spark, hot_person, stored_plans, name
):
    result_df = discover_jobs()[name](spark, hot_person.folder)
    assert any(
        "row_salt" in plan for plan in [*stored_plans, get_formatted_plan(result_df)]
    )
    assert_results_equal(result_df, hot_person.defined(name))


def get_max_shuffle_partitions(plans: list[str], key: str) -> int:
    """Return the largest partition count among shuffles whose first hash partitioning column is `key`."""
    return max(
        int(count)
        for plan in plans
        for count in re.findall(rf"hashpartitioning\({key}#.*?, (\d+)\), ", plan)
    )


@pytest.mark.parametrize(
    "name",
    [
        "treatment_persistence",
        "drug_class_outcome_summary",
        "drug_outcome_all_cohorts",
        "washout_sensitivity",
        "rule_based_cohorts",
    ],
)
def test_shuffle_partitions_scale_with_row_count(
    spark, hot_person, stored_plans, monkeypatch, name
):
    monkeypatch.setattr(skew, "TASK_ROWS", 2000)
    result_df = discover_jobs()[name](spark, hot_person.folder)
    assert (
        get_max_shuffle_partitions(
            [*stored_plans, get_formatted_plan(result_df)], "person_id"
        )
        >= 30
    )
    assert_results_equal(result_df, hot_person.defined(name))


def test_salting_by_date_preserves_summary(spark, tangled, stored_plans, monkeypatch):
    monkeypatch.setattr(
        followup,
        "people_with_many_periods",
        lambda periods: {n: n for n in range(1, 100)},
    )
    assert_results_equal(
        drugs.drug_outcome_all_cohorts(spark, tangled.folder),
        tangled.defined("drug_outcome_all_cohorts"),
    )
    assert any("day_salt" in plan for plan in stored_plans)


@pytest.fixture(scope="module")
def intermittent(tmp_path_factory):
    """Return a source where one person is observed every other day for 16 years, with episodes and eras throughout."""
    days = [date(2008, 1, 1) + timedelta(n) for n in range(5800)]
    periods = [(n, days[0], days[500]) for n in (1, 2)] + [
        (1, day, day) for day in days[::2]
    ]
    tables = {
        "person": [(1, 1, 1950, 1), (2, 1, 1950, 2)],
        "observation_period": with_row_ids(periods),
        "cohort": [(1, 2, days[9])]
        + [(1 + n % 2, 1, days[n], days[n + n % 90]) for n in range(3000, 5700, 7)],
        "drug_era": with_row_ids(
            [(1, 101 + n % 3, days[n], days[n + 70]) for n in range(400, 5700, 50)]
        ),
    }
    tables["cohort"].append((1, 1, days[470]))
    return DuckDbSource(write_source(tmp_path_factory.mktemp("intermittent"), **tables))


@pytest.mark.parametrize(
    "name",
    [
        "annual_prevalence",
        "monthly_incidence",
        "overall_incidence_all_cohorts",
        "site_pooled_incidence",
        "recurrent_event_rate",
        "outcome_timing_profile",
        "concomitant_drug_outcomes",
    ],
)
def test_person_with_many_disjoint_periods_is_salted_by_date(
    spark, intermittent, stored_plans, name
):
    assert (
        observation.people_with_many_periods(Cdm(spark, intermittent.folder).periods)[1]
        > 1
    )
    result_df = discover_jobs()[name](spark, intermittent.folder)
    assert any(
        "day_salt" in plan for plan in [*stored_plans, get_formatted_plan(result_df)]
    )
    assert_results_equal(result_df, intermittent.defined(name))


def test_sentinel_end_dates_do_not_inflate_denominator_row_count(spark, tmp_path):
    rows = [
        (n, date(2008 + n % 15, 1, 1), "2023-12-31" if n % 3 else "9999-12-31")
        for n in range(300)
    ]
    periods_df = Cdm(
        spark, write_source(tmp_path, observation_period=with_row_ids(rows))
    ).periods
    assert (
        observation.build_observed_year_bitmaps(
            periods_df, strata.get_reported_years(periods_df)
        ).count()
        == 300
    )


def test_year_bounds_are_pushed_down_without_dropping_reversed_periods(spark, tmp_path):
    rows = [
        (1, "2012-12-31", "2012-01-01"),
        (2, "2009-01-01", "2012-01-01"),
        (3, "2009-01-01", "2011-12-31"),
    ]
    cdm = Cdm(
        spark,
        write_source(
            tmp_path, person=[(1,), (2,), (3,)], observation_period=with_row_ids(rows)
        ),
    )
    observed_df = strata.build_observed_person_years(
        cdm.person, cdm.periods, YearRange(2012, 2012)
    )
    assert_rows_equal(
        observed_df.select("person_id", "index_year"), [(1, 2012), (2, 2012)]
    )
    lower_bound = "observation_period_end_date,2012-01-01"
    upper_bound = "observation_period_start_date,2012-12-31"
    assert (
        f"GreaterThanOrEqual({lower_bound}), LessThanOrEqual({upper_bound})"
        in get_formatted_plan(observed_df)
    )


def test_period_pairs_are_counted_without_being_materialized(spark, tmp_path):
    num_duplicates = 100_000
    source = write_source(
        tmp_path,
        observation_period=with_row_ids(
            [(1, "2010-01-01", "2012-01-11")] * num_duplicates
        ),
        drug_era=[(1, 1, 101, "2012-01-01", "2012-01-03")],
        cohort=[(1, 1, "2012-01-08")],
    )
    num_pairs = num_duplicates**2
    assert_rows_equal(
        drugs.followup_breakdown(spark, source),
        [(101, num_pairs, 0, 2 * num_pairs, 0, 0, 10 * num_pairs, 0, 3 * num_pairs)],
    )


def test_cohort_and_year_filters_are_pushed_down(spark, tiny):
    plan = get_formatted_plan(
        incidence.overall_incidence_year_ranges(
            spark, tiny.folder, ranges=[YearRange(2012, 2019)]
        )
    )
    assert "EqualTo(cohort_definition_id,1)" in plan
    assert "GreaterThanOrEqual(cohort_start_date,2012-01-01)" in plan
    assert "LessThanOrEqual(observation_period_end_date,2019-12-31)" in plan


def test_drug_era_is_scanned_once_with_column_pruning(spark, tiny):
    plan = get_formatted_plan(drugs.washout_sensitivity(spark, tiny.folder))
    assert plan.count("drug_era.parquet") == 1
    assert "GreaterThan(drug_concept_id,0)" in plan
    assert (
        "ReadSchema: struct<person_id:bigint,drug_concept_id:bigint,drug_era_start_date:date>"
        in plan
    )
