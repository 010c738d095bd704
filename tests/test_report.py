"""Tests for the report's three analyses, using eight synthetic people and hand-computed expected results."""

import csv
from datetime import date
from pathlib import Path

import pytest

from cohortlens import Source, YearRange
from cohortlens.plans import drugs, incidence, report
from tests.support.compare import assert_rows_equal, sorted_rows
from tests.support.sources import with_row_ids, write_source

MALE, FEMALE = 8507, 8532
CONCEPTS = [
    (MALE, "MALE"),
    (FEMALE, "FEMALE"),
    (101, "drug_a"),
    (102, "drug_b"),
    (103, "drug_c"),
    (105, "drug_e"),
]
PEOPLE = [
    (1, MALE, 1980),
    (2, FEMALE, 1985),
    (3, MALE, 1971),  # changes age band in 2011
    (4, FEMALE, 1950),
    (5, FEMALE, 1989),
    (6, MALE, 2013),  # aged -3 in 2010
    (7, 0, 1960),  # gender without a concept row
    (8, MALE, 1978),
]
PERIODS = [
    (1, "2010-01-01", "2013-12-31"),  # 1460 days truncate to three years
    (2, "2010-01-01", "2012-06-30"),
    (3, "2010-01-01", "2010-03-31"),  # two periods in one year
    (3, "2010-07-01", "2013-06-30"),
    (4, "2011-01-01", "2012-12-31"),
    (5, "2013-01-01", "2013-12-31"),  # no period starts in 2012 or 2014
    (6, "2010-01-01", "2010-12-31"),
    (7, "2010-01-01", "2014-01-01"),  # 1461 days count as four years
    (8, "2011-01-01", "2011-12-31"),
]
EPISODES = [
    (1, 1, "2011-03-01"),
    (1, 1, "2011-09-01"),
    (1, 1, "2013-05-01"),
    (1, 2, "2012-08-01"),  # after the observation period
    (1, 3, "2011-08-01"),
    (
        1,
        4,
        "2010-06-01",
    ),  # before the observation period, in a stratum with no population
    (2, 5, "2013-02-01"),
]
ERAS = [
    (1, 101, "2011-01-01", "2011-06-30"),  # day 365 of the observation period
    (1, 101, "2012-01-01", "2012-02-01"),
    (2, 101, "2012-06-01", "2012-09-30"),  # ends after the observation period
    (3, 101, "2011-08-01", "2011-08-31"),  # outcome on the index date
    (7, 101, "2012-01-01", "2012-01-31"),
    (4, 101, "2011-12-31", "2012-01-31"),  # day 364, one day short of the washout
    (
        4,
        101,
        "2012-06-01",
        "2012-06-30",
    ),  # satisfies the washout, but is not the first exposure
    (7, 102, "2012-01-01", "2012-03-01"),  # no user has the outcome
    (4, 103, "2012-03-01", "2012-03-31"),  # the drug's only user has a prior outcome
    (1, 104, "2011-02-01", "2011-02-10"),  # no concept row
    (1, 105, "2011-01-10", "2011-01-20"),
    (1, 0, "2011-02-01", "2011-02-10"),  # unmapped
]


def build_source(
    folder,
    people=PEOPLE,
    periods=PERIODS,
    episodes=EPISODES,
    eras=ERAS,
    concepts=CONCEPTS,
    **extra_tables,
):
    return write_source(
        folder,
        person=people,
        observation_period=with_row_ids(periods),
        cohort=episodes,
        drug_era=with_row_ids(eras),
        concept=concepts,
        **extra_tables,
    )


def read_published_csv(path: Path) -> list[list[str]]:
    (part_file,) = path.glob("part-*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return build_source(tmp_path_factory.mktemp("eight"))


def test_stratified_incidence(spark, source, tmp_path):
    expected = [
        (2010, "FEMALE", 2, None, 1, None),
        (2010, "MALE", 0, None, 1, None),
        (2010, "MALE", 3, None, 2, None),
        (2011, "FEMALE", 2, None, 1, None),
        (2011, "FEMALE", 6, None, 1, None),
        (2011, "MALE", 3, 1, 2, 0.5),
        (2011, "MALE", 4, 1, 1, 1.0),
        (2013, "FEMALE", 2, None, 1, None),
        (2013, "MALE", 3, 1, 1, 1.0),
        (2013, "MALE", 4, None, 1, None),
    ]
    assert_rows_equal(
        report.stratified_incidence(spark, source, out_dir=tmp_path), expected
    )
    header, *csv_rows = read_published_csv(tmp_path / "1_test_stratified.csv")
    assert header == [
        "INDEX_YEAR",
        "GENDER",
        "AGE_DECILE",
        "PERSON_COUNT",
        "TOTAL_COUNT",
        "INCIDENCE",
    ]
    assert csv_rows == [
        [str(0 if value is None else value) for value in row] for row in expected
    ]


def test_stratified_incidence_with_dirty_data(spark, tmp_path):
    dirty_source = build_source(
        tmp_path,
        people=[
            (3, MALE, None),
            (9, MALE, 1980),
            *(row for row in PEOPLE if row[0] != 3),
        ],
        periods=[*PERIODS, (8, "2013-06-01", "2010-06-01")],
        episodes=[*EPISODES, (1, 9, "2013-01-01")],
        concepts=[*CONCEPTS, (0, "MALE")],
    )
    assert_rows_equal(
        incidence.stratified_incidence_year_range(
            spark, dirty_source, year_start=2011, year_end=None
        ).filter("gender = 'MALE'"),
        [
            (
                2011,
                "MALE",
                None,
                None,
                1,
                None,
            ),  # has a case, but a null age band never matches in the join
            (2011, "MALE", 3, 1, 2, 0.5),
            (
                2011,
                "MALE",
                5,
                None,
                1,
                None,
            ),  # different gender concept ID with the same name
            (2013, "MALE", None, None, 1, None),
            (
                2013,
                "MALE",
                3,
                2,
                1,
                2.0,
            ),  # includes a case with no observation period, excludes a reversed period
            (2013, "MALE", 5, None, 1, None),
        ],
    )


def test_trellis_has_consecutive_panel_indexes_and_shared_axes(spark, source):
    points = report.incidence_trellis(spark, source).collect()
    assert len(points) == 10
    assert {(point.age_decile, point.panel_index) for point in points} == {
        (0, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (6, 5),
    }
    assert {
        (point.year_min, point.year_max, point.incidence_max) for point in points
    } == {(2010, 2013, 1000.0)}


def test_overall_rate_truncates_person_years_and_excludes_periods_crossing_range_bounds(
    spark, source
):
    ranges = [
        YearRange(),
        YearRange(2011, 2012),
        YearRange(2013, 2013),
        YearRange(2020, 2020),
    ]
    assert_rows_equal(
        incidence.overall_incidence_year_ranges(spark, source, ranges=ranges),
        [
            (None, None, 4, 12, 100_000 / 3),
            (2011, 2012, 3, 1, 300_000.0),
            (2013, 2013, 1, 0, None),
            (2020, 2020, 0, None, None),
        ],
    )


def test_new_user_cohort_selects_first_exposure_before_applying_washout(spark, source):
    def get_drug_person_pairs(**options):
        return [
            row[:2]
            for row in sorted_rows(drugs.new_user_cohort(spark, source, **options))
        ]

    assert get_drug_person_pairs() == [
        (101, 1),
        (101, 2),
        (101, 3),
        (101, 7),
        (102, 7),
        (103, 4),
        (104, 1),
        (105, 1),
    ]
    assert (101, 4) in get_drug_person_pairs(washout_days=364)


def test_drug_outcome_summary(spark, source):
    days_per_year = 365.25
    assert_rows_equal(
        report.drug_outcome_summary(spark, source),
        [
            (
                101,
                "drug_a",
                1,
                1,
                3,
                2,
                150 / days_per_year,
                2000 / 3,
                4870.0,
                1,
                819 / days_per_year,
                1000 / 3,
                1000 * days_per_year / 819,
            ),
            (103, "drug_c", 1, 1, 0, 0, 0.0, 0.0, 0.0, 0, 0.0, 0.0, 0.0),
            (
                105,
                "drug_e",
                1,
                1,
                1,
                0,
                10 / days_per_year,
                0.0,
                0.0,
                1,
                50 / days_per_year,
                1000.0,
                7305.0,
            ),
        ],
    )


@pytest.mark.parametrize(
    ("change", "at_risk", "pp_cases", "pp_days", "itt_cases", "itt_days"),
    [
        pytest.param(
            {"eras": [(1, 105, "2011-01-10", "2011-03-01")]},
            1,
            1,
            50,
            1,
            50,
            id="outcome on the last day",
        ),
        pytest.param(
            {"periods": [*PERIODS, PERIODS[0]]}, 4, 0, 40, 4, 200, id="repeated period"
        ),
        pytest.param(
            {"periods": [*PERIODS, (1, "2011-01-01", "2011-01-30")]},
            2,
            0,
            20,
            1,
            70,
            id="short overlap",
        ),
        pytest.param(
            {"eras": [*ERAS, (1, 105, "2011-01-10", "2011-01-15")]},
            1,
            0,
            5,
            1,
            50,
            id="tied starts",
        ),
        pytest.param(
            {"eras": [(1, 105, "2011-01-10", None)]}, 1, 0, 0, 1, 50, id="no end"
        ),
    ],
)
def test_drug_outcome_summary_edge_cases(
    spark, tmp_path, change, at_risk, pp_cases, pp_days, itt_cases, itt_days
):
    summary_df = report.drug_outcome_summary(
        spark, build_source(tmp_path, **change)
    ).filter("cohort_definition_id = 105")
    assert_rows_equal(
        summary_df.select(
            "num_persons_pp_risk",
            "num_persons_post_pp",
            "pt_pp",
            "num_persons_post_itt",
            "pt_itt",
        ),
        [(at_risk, pp_cases, pp_days / 365.25, itt_cases, itt_days / 365.25)],
    )


def test_time_at_risk_respects_outcome_washout_and_study_end_parameters(spark, source):
    result_df = drugs.time_at_risk(
        spark, source, cohort_id=2, washout_days=364, study_end=date(2012, 1, 10)
    )
    expected = (
        101,
        4,
        date(2011, 12, 31),
        date(2012, 1, 10),
        None,
        False,
        10,
        False,
        31,
    )
    assert_rows_equal(result_df.filter("person_id = 4"), [expected])


def test_report_recovers_from_partial_write_and_applies_year_range_only_to_incidence(
    spark, source, tmp_path
):
    # Simulate a run that failed partway through writing its first output.
    partial_output = tmp_path / "1_test_stratified.csv"
    (partial_output / "_temporary").mkdir(parents=True)
    (partial_output / "part-00000-stopped.csv").write_text("INDEX_YEAR,GEN")
    (tmp_path / "notes.txt").write_text("not an output")

    outputs_df = report.cohort_report(
        spark, source, year_start=2011, year_end=2012, out_dir=tmp_path
    )

    expected_rate_sum = 7305 + 365_250 / 819
    assert_rows_equal(
        outputs_df.drop("header"),
        [
            ("1_test_aggregated.csv", 1, 300_000.0),
            ("1_test_drug_outcome_summary.csv", 3, expected_rate_sum),
            ("1_test_stratified.csv", 4, 1.5),
            ("drug_outcome_summary.csv", 3, expected_rate_sum),
        ],
    )
    assert not (partial_output / "_temporary").exists()
    assert (tmp_path / "notes.txt").exists()


def test_drug_names_round_trip_through_csv(spark, tangled, tmp_path):
    summary_df = report.drug_outcome_summary(spark, tangled.folder, out_dir=tmp_path)
    names_by_id = {
        str(row[0]): "0" if row[1] is None else row[1] for row in summary_df.collect()
    }
    assert {'a, "b"', " padded ", "two\nlines é\\", ""} <= set(names_by_id.values())
    for output_name in (
        "drug_outcome_summary.csv",
        "1_Tangled Fund's Claims_drug_outcome_summary.csv",
    ):
        assert {
            row[0]: row[1] for row in read_published_csv(tmp_path / output_name)[1:]
        } == names_by_id


def test_cohort_table_supports_custom_name_and_location(spark, source, tmp_path):
    episodes_df = spark.sql(
        """SELECT 5 AS COHORT_DEFINITION_ID, 1 AS subject_id, TIMESTAMP_NTZ'2011-03-01 10:00:00' AS cohort_start_date,
                  DATE'2011-03-02' AS cohort_end_date, 'ignored' AS remark"""
    )
    episodes_df.write.parquet(f"{tmp_path}/mine.parquet")
    custom_source = Source(
        source, cohort_location=str(tmp_path), cohort_table="mine", name="given"
    )
    assert_rows_equal(
        report.overall_incidence_rate(spark, custom_source, cohort_id=5),
        [("given", 100_000 / 12)],
    )


@pytest.mark.parametrize("names", [[], [("one",), ("two",)]])
def test_report_requires_exactly_one_source_name(spark, tmp_path, names):
    with pytest.raises(ValueError, match="exactly one name"):
        report.cohort_report(
            spark,
            build_source(tmp_path / "in", cdm_source=names),
            out_dir=tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_shareable_export_suppresses_small_counts_and_removes_stale_files(
    spark, tangled, tmp_path
):
    stale_output = tmp_path / "shareable" / "77_old_stratified.csv"
    stale_output.mkdir(parents=True)
    export_df = incidence.shareable_incidence_export(
        spark, tangled.folder, out_dir=tmp_path
    )
    output_paths = sorted((tmp_path / "shareable").glob("*.csv"))
    assert [path.name for path in output_paths] == [
        f"{n}_Tangled Fund's Claims_stratified.csv" for n in (-7, 1, 2, 3, 9)
    ]
    csv_rows = [row for path in output_paths for row in read_published_csv(path)[1:]]
    assert len(csv_rows) == export_df.count()
    assert not {count for row in csv_rows for count in row[3:5]} & {"1", "2", "3", "4"}
    assert {(row[3], row[5]) for row in csv_rows if row[6] == "true"} == {("", "")}
    strata = [
        (int(row[0]), row[1], int(row[2]))
        for row in read_published_csv(output_paths[1])[1:]
    ]
    assert strata == sorted(strata)
