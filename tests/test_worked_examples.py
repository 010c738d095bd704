"""Tests of jobs against hand-calculated results, using small synthetic datasets that cover boundary conditions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from math import exp, log, sqrt

import pytest

from cohortlens.jobs import discover_jobs
from tests.support.compare import assert_rows_equal
from tests.support.sources import with_row_ids, write_source

EXAMPLES = {}


def example(function):
    """Register a test case. The function must be named after a job and return (input tables, ordered expected rows)."""
    EXAMPLES[function.__name__] = function()
    return function


def day(offset: int) -> date:
    return date(2012, 1, 1) + timedelta(offset)


def observed(*end_offsets: int) -> list[tuple]:
    """Build observation periods for person IDs 1, 2, ... that start just early enough to meet the washout on day 0."""
    return with_row_ids(
        [
            (person_id, day(-365), day(end))
            for person_id, end in enumerate(end_offsets, 1)
        ]
    )


@example
def incidence_margins():
    """A person who is a case in two years, at ages 39 and 40, is counted once in each subtotal."""
    tables = {
        "person": [(1, 1, 1973)],
        "concept": [(1, "F")],
        "observation_period": with_row_ids(
            [(1, "2012-12-31", "2012-12-31"), (1, "2013-01-01", "2013-01-01")]
        ),
        "cohort": [(1, 1, "2012-01-01"), (1, 1, "2013-12-31")],
    }
    groups = (
        [(None, None), (None, 3), (None, 4)],
        [(2012, None), (2012, 3)],
        [(2013, None), (2013, 4)],
    )
    strata = [
        (year, gender, age_decile)
        for group in groups
        for gender in (None, "F")
        for year, age_decile in group
    ]
    return tables, [
        (1, *stratum, 1, 1, 1.0, 1 / (1 + 1.96**2), 1.0) for stratum in strata
    ]


@example
def standardized_incidence():
    """The standard population has four person-years in the younger stratum and one in the older.

    In 2013 only the younger stratum is present, so it gets the full weight.
    """
    tables = {
        "person": [(1, 1, 1980), (2, 1, 1980), (3, 1, 1940), (4, 1, None)],
        "concept": [(1, "F")],
        "observation_period": with_row_ids(
            [
                (1, day(0), day(366)),
                (2, day(0), day(366)),
                (3, day(0), day(365)),
                (4, day(366), day(400)),
            ]
        ),
        "cohort": [
            (1, 1, day(365)),
            (1, 3, day(5)),
            (1, 1, day(366)),
            (1, 4, day(366)),
        ],
    }
    return tables, [
        (1, 2012, 2, 3, 2000 / 3, 1000 * (0.8 / 2 + 0.2), 1000 * sqrt(0.64 / 4 + 0.04)),
        (1, 2013, 1, 2, 500.0, 500.0, 500.0),
    ]


@example
def incidence_trend():
    """Incidence in cohort 1 doubles annually, with one year missing. Cohort 2 has cases in only two years."""
    tables = {
        "person": [(n, 1, 1982) for n in range(8)],
        "concept": [(1, "F")],
        "observation_period": with_row_ids(
            [
                (n, day(366 * year_offset), day(366 * year_offset))
                for n in range(8)
                for year_offset in range(4)
            ]
        ),
        "cohort": [
            (1, n, f"{2012 + year_offset}-06-01")
            for year_offset in (0, 1, 3)
            for n in range(2**year_offset)
        ]
        + [(2, 0, "2012-06-01"), (2, 0, "2013-06-01")],
    }
    ci_factor = exp(1.96 / sqrt(2 * 1 + 8 * 9 - 26**2 / 11))
    return tables, [(1, "F", 3, 3, 11, 2.0, 2 / ci_factor, 2 * ci_factor)]


@example
def site_pooled_incidence():
    """Sites 1 and 2 each have one case, in 10 and 1,000 days. Site 3's episode is one day after observation ends."""
    tables = {
        "person": [
            (1, 1, 1950, 1),
            (2, 1, 1950, 2),
            (3, 1, 1950, 3),
            (4, 1, 1950, None),
        ],
        "observation_period": with_row_ids(
            [(n, day(0), day(999 if n == 2 else 9)) for n in (1, 1, 2, 3, 4)]
        ),
        "cohort": [
            (1, 1, day(9)),
            (1, 1, day(8)),
            (1, 2, day(0)),
            (1, 3, day(10)),
            (1, 4, day(1)),
        ],
    }
    tau2 = log(100) ** 2 / 2 - 1
    pooled_rate = 100_000 * 365.25 / 100
    ci_factor = exp(1.96 * sqrt((1 + tau2) / 2))
    return tables, [
        (1, 2, 2, tau2, pooled_rate, pooled_rate / ci_factor, pooled_rate * ci_factor)
    ]


@example
def recurrent_event_rate():
    """The event on day -10 precedes observation but still suppresses the episode on day 80.

    Days 81 and 172 count as events and are person 1's only days at risk.
    """
    tables = {
        "observation_period": with_row_ids(
            [(1, day(0), day(199)), (2, day(0), day(7))]
        ),
        "cohort": [(1, 1, day(offset)) for offset in (-10, 80, 81, 171, 172)],
    }
    return tables, [(1, 2, 1, 1, 2 + 8, 100_000 * 365.25 * 2 / 10)]


@example
def outcome_free_survival():
    """Person 2 is censored on the day of the first case and stays in its risk set. Person 5's outcome is at index."""
    tables = {
        "observation_period": observed(99, 10, 9, 20, 99),
        "drug_era": with_row_ids([(n, 101, day(0), day(1)) for n in range(1, 6)]),
        "cohort": [(1, 1, day(10)), (1, 3, day(10)), (1, 4, day(20)), (1, 5, day(0))],
    }
    return tables, [
        (101, 10, 3, 1, 2 / 3, 2 / 3 * sqrt(1 / 6)),
        (101, 20, 1, 1, 0.0, None),
    ]


@example
def same_class_comparison():
    """Person 1 starts drug 101 a day before drug 102, and person 3 starts both on the same day.

    Person 4 has no comparator in the same age group.
    """
    tables = {
        "person": [(1, 1, 1973), (2, 1, 1982), (3, 1, 1980), (4, 1, 1972)],
        "observation_period": observed(99, 99, 99, 99),
        "drug_era": with_row_ids(
            [
                (1, 101, day(0)),
                (1, 102, day(1)),
                (2, 102, day(0)),
                (3, 101, day(0)),
                (3, 102, day(0)),
                (4, 101, day(0)),
            ]
        ),
        "cohort": [(1, 1, day(10)), (1, 2, day(30)), (1, 3, day(1)), (1, 4, day(5))],
        "concept_relationship": [
            (drug_id, parent_id, "Is a")
            for drug_id in (101, 102)
            for parent_id in (201, 202)
        ],
    }
    return tables, [(101, 102, 2, 1, 2, 1, 15, 30, 3.0)]


@example
def concomitant_drug_outcomes():
    """Drug 101's eras merge across a 30-day gap. Drug 103 starts on the onset date, and drug 104 the day after."""
    eras = [(101, 0, 5), (101, 35, 99), (102, 20, 39), (103, 40, 99), (104, 41, 99)]
    tables = {
        "observation_period": with_row_ids(
            [(1, day(0), day(24)), (1, day(30), day(99))]
        ),
        "drug_era": with_row_ids(
            [(1, drug_id, day(start), day(end)) for drug_id, start, end in eras]
        ),
        "cohort": [(1, 1, day(40))],
    }
    return tables, [(101, 102, 1, 5 + 10, 0, 0.0), (101, 103, 1, 1, 1, 365_250.0)]


@example
def drug_outcome_as_of_releases():
    """The era arrives just before the 2012 release cutoff, and the case just misses it.

    An earlier episode arrives late, in 2014.
    """
    cutoff = datetime(2013, 1, 1, tzinfo=timezone.utc)
    tables = {
        "observation_period": observed(9999),
        "drug_era": [
            (1, 1, 101, day(0), day(1), 1, cutoff - timedelta(microseconds=1))
        ],
        "cohort": [
            (1, 1, day(100), None, cutoff),
            (1, 1, day(0), None, cutoff.replace(year=2014)),
        ],
    }
    return tables, [(2012, 101, 1, 0, 365, 0.0), (2013, 101, 1, 1, 100, 3652.5)]


@example
def top_drugs_per_outcome():
    """Three drugs tie at one case per 49 days, and floating-point rounding must not break the tie.

    The drug with the highest rate is excluded because it has only two cases.
    """
    user_drug_ids = [101] * 3 + [102] * 9 + [103] * 3 + [104] * 2 + [105] * 3
    onset_days = {101: 49, 102: 49, 103: 49, 104: 1, 105: 48}
    tables = {
        "observation_period": observed(*[99] * len(user_drug_ids)),
        "drug_era": with_row_ids(
            [
                (n, drug_id, day(0), day(49))
                for n, drug_id in enumerate(user_drug_ids, 1)
            ]
        ),
        "cohort": [
            (1, n, day(onset_days[drug_id]))
            for n, drug_id in enumerate(user_drug_ids, 1)
        ],
        "concept": [(drug_id, None) for drug_id in onset_days],
    }
    ranked_drugs = [(105, 3, 144), (102, 9, 441), (101, 3, 147), (103, 3, 147)]
    return tables, [
        (1, rank, drug_id, None, cases, days / 365.25, 365_250 * cases / days)
        for rank, (drug_id, cases, days) in enumerate(ranked_drugs, 1)
    ]


@example
def treatment_persistence():
    """People 1 to 4 persist, switch, restart and discontinue, respectively, each by a one-day margin.

    Person 5 is excluded because their observation period is one day too short.
    """
    eras = [
        (1, 101, 0, 365),
        (1, 102, 1, 1),
        (2, 101, 0, 364),
        (2, 102, 365, 365),
        (3, 101, 0, 0),
        (3, 101, 365, 400),
    ]
    eras += [
        (4, 101, 0, 0),
        (4, 101, 366, 366),
        (4, 102, -1, 9),
        (4, 102, 100, 100),
        (5, 101, 0, 999),
    ]
    tables = {
        "observation_period": observed(365, 365, 365, 365, 364),
        "drug_era": with_row_ids(
            [
                (person_id, drug_id, day(start), day(end))
                for person_id, drug_id, start, end in eras
            ]
        ),
        "concept_relationship": [(101, 201, "Is a"), (102, 201, "Is a")],
    }
    return tables, [(101, 4, 1, 1, 1, 1, (365 + 364 + 1 + 0) / 365 / 4)]


@example
def rule_based_cohorts():
    """The episode on day 0 is treated, and the one on day 29 is confirmed by the one on day 394.

    Only the episode on day 760 meets both rules and has no episode in the preceding year.
    """
    tables = {
        "observation_period": with_row_ids(
            [(1, day(0), day(99)), (1, day(700), day(770))]
        ),
        "cohort": [(1, 1, day(offset)) for offset in (0, 29, 394, 760, 790)],
        "drug_era": with_row_ids([(1, 101, day(30)), (1, 101, day(760))]),
    }
    return tables, [
        ("confirmed", 1, 1, day(29), day(99)),
        ("strict", 1, 1, day(760), day(770)),
        ("treated", 1, 1, day(0), day(99)),
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all examples concurrently, since jobs on such small inputs spend most of their time waiting."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        return discover_jobs()[name](
            spark, write_source(base_dir / name, **EXAMPLES[name][0])
        ).toArrow()

    with ThreadPoolExecutor(6) as executor:
        yield {name: executor.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name][1])
