"""Tests for the command-line interface."""

import pytest

from cohortlens import YearRange, cli
from cohortlens.jobs import discover_jobs
from cohortlens.plans import incidence
from tests.support.compare import assert_results_equal


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


@pytest.mark.parametrize(
    "arguments",
    [
        ["cohort_report", "database:cdm"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_runs_job_and_saves_output(spark, tangled, tmp_path, capsys):
    options = [
        "--cohort-id",
        "2",
        "--ranges",
        ":2012",
        "2013:",
        "--save",
        f"{tmp_path}/rates",
    ]
    cli.main(["overall_incidence_year_ranges", tangled.folder, *options])
    assert "incidence_per_100k_years" in capsys.readouterr().out
    ranges = [YearRange(None, 2012), YearRange(2013, None)]
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/rates"),
        incidence.overall_incidence_year_ranges(
            spark, tangled.folder, cohort_id=2, ranges=ranges
        ),
    )
