"""Job registry."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortlens.plans import (
    approximate,
    cohorts,
    drugs,
    estimation,
    incidence,
    loading,
    report,
    stages,
    updates,
)
from cohortlens.streaming import drugs as drug_streams
from cohortlens.streaming import episodes as episode_streams
from cohortlens.streaming import periods as period_streams

_JOB_MODULES = (
    report,
    stages,
    loading,
    updates,
    incidence,
    drugs,
    cohorts,
    approximate,
    estimation,
    episode_streams,
    drug_streams,
    period_streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name, in definition order."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
