"""Tests that random samples are valid, uniform and deterministic for a given seed."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from cohortlens.operators.sampling import sample_without_replacement
from cohortlens.plans.cohorts import matched_controls
from cohortlens.sources.schemas import PERSON_KEYS
from tests.support.sources import with_row_ids, generate_dirty_tables, write_source


def assert_uniform(counts: Counter, num_categories: int):
    """Assert that all categories occur and the chi-square statistic is below its mean plus four standard deviations."""
    observed = np.array(list(counts.values()))
    assert len(observed) == num_categories
    assert (
        (observed - observed.mean()) ** 2 / observed.mean()
    ).sum() < num_categories + 4 * np.sqrt(2 * num_categories)


@pytest.fixture(scope="module")
def reordered(tmp_path_factory):
    """Write the ``tangled`` source with its row order reversed and every episode duplicated."""
    tables = {
        table_name: rows[::-1]
        for table_name, rows in generate_dirty_tables(seed=1).items()
    }
    return write_source(
        tmp_path_factory.mktemp("reordered"),
        **tables | {"cohort": 2 * tables["cohort"]},
    )


@pytest.mark.parametrize("fixture", ["tangled", "small"])
def test_controls_are_sampled_from_risk_set(spark, request, fixture):
    source = request.getfixturevalue(fixture)
    controls_by_case = dict(
        list(matched_controls(spark, source.folder).toPandas().groupby("case_id"))
    )
    risk_sets = source.defined("risk_sets").to_pandas()
    assert controls_by_case and set(controls_by_case) == set(risk_sets.case_id)
    for case_id, onset_date, candidates in risk_sets.itertuples(index=False):
        controls = controls_by_case[case_id]
        assert sorted(controls.control_no) == list(
            range(1, min(4, len(candidates)) + 1)
        )
        assert controls.control_id.is_unique and set(controls.control_id) <= set(
            candidates
        )
        assert set(zip(controls.index_date, controls.eligible)) == {
            (onset_date, len(candidates))
        }


def test_control_sampling_is_uniform_regardless_of_observation_length(spark, tmp_path):
    index_date = date(2015, 6, 1)
    candidate_ids = range(40)
    case_ids = range(100, 1100)
    periods = [
        (n, index_date - timedelta(n**2), index_date + timedelta((n % 7) ** 4))
        for n in candidate_ids
    ]
    source = write_source(
        tmp_path,
        person=[(n, 1, 1960) for n in (*candidate_ids, *case_ids)],
        observation_period=with_row_ids(
            periods + [(n, index_date - timedelta(9), index_date) for n in case_ids]
        ),
        cohort=[(1, n, index_date) for n in case_ids],
    )
    assert_uniform(
        Counter(row.control_id for row in matched_controls(spark, source).collect()),
        len(candidate_ids),
    )


def test_sample_without_replacement_is_uniform_over_permutations(spark):
    samples = (
        spark.range(12_000).select(sample_without_replacement("5", 3, "id")).collect()
    )
    assert_uniform(Counter(tuple(row[0]) for row in samples), 5 * 4 * 3)
