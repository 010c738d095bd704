"""Looking at physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic import dataframe


def get_formatted_plan(result: DataFrame) -> str:
    """The plan that ``explain("formatted")`` would print."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def sum_plan_metric(result: DataFrame, node_name: str, metric: str) -> int:
    """Run a query that is not adaptive, and sum one metric over the nodes whose name starts as given."""
    result.collect()
    pending = [result._jdf.queryExecution().executedPlan()]
    total = 0
    while pending:
        node = pending.pop()
        pending += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName().startswith(node_name):
            total += node.metrics().apply(metric).value()
    return total


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Gather the plans of all results that are checkpointed or written."""
    plans = []

    def recording(method):
        def record(rows):
            plans.append(get_formatted_plan(rows))
            return method(rows)

        return record

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe.DataFrame, "checkpoint", recording(dataframe.DataFrame.checkpoint)
        )
        patch.setattr(
            dataframe.DataFrame,
            "write",
            property(recording(dataframe.DataFrame.write.fget)),
        )
        yield plans


def assert_distributed(plans: list[str]) -> None:
    """No plan joins without a key, calls Python row by row, or runs a window over a whole table."""
    unpartitioned_window = (
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
    )
    for plan in plans:
        found = re.search(
            rf"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|{unpartitioned_window}",
            plan,
        )
        assert not found, f"{found.group()} in\n{plan}"
