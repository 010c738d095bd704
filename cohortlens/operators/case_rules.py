"""Cohorts built from case definitions, whose rules require or exclude records around a candidate episode."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, expr, unix_date

from cohortlens.functions.columns import alias_columns
from cohortlens.operators.cohorts import get_episode_intervals
from cohortlens.operators.exposures import get_era_intervals
from cohortlens.operators.observation import SPAN_DATE_COLUMNS
from cohortlens.operators.skew import repartition_by_keys, overlap_join, reduce_hot_keys

_RULE_PATTERN = re.compile(r"(no-)?(episode|era):(-?\d+):(-?\d+)")


@dataclass(frozen=True)
class CaseRule:
    """A criterion that an ``episode`` of the same cohort, or a mapped drug ``era``, starts within a time window.

    ``first_day`` and ``last_day`` are inclusive offsets from the candidate episode's start.
    If ``required`` is false, no such record may start in the window.
    """

    record: str
    first_day: int
    last_day: int
    required: bool = True

    def __post_init__(self) -> None:
        if not _RULE_PATTERN.fullmatch(str(self)) or self.first_day > self.last_day:
            raise ValueError(f"not a rule: {self}")

    def __str__(self) -> str:
        return f"{'' if self.required else 'no-'}{self.record}:{self.first_day}:{self.last_day}"


@dataclass(frozen=True)
class CaseDefinition:
    """A set of rules that must all be satisfied. ``name`` is also used as the output cohort table name."""

    name: str
    rules: tuple[CaseRule, ...]

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(f"not a plain table name: {self.name!r}")

    def __str__(self) -> str:
        return f"{self.name}={','.join(map(str, self.rules))}"

    @classmethod
    def parse(cls, text: str) -> "CaseDefinition":
        """Parse a definition such as ``new_treated=era:0:30,no-episode:-365:-1``."""
        name, _, rules_text = text.partition("=")
        matches = [
            _RULE_PATTERN.fullmatch(rule) for rule in rules_text.split(",") if rule
        ]
        if not all(matches):
            raise ValueError(f"not a definition: {text!r}")
        return cls(
            name,
            tuple(
                CaseRule(match[2], int(match[3]), int(match[4]), not match[1])
                for match in matches
            ),
        )


def apply_case_definitions(
    cohort: DataFrame,
    eras: DataFrame,
    spans: DataFrame,
    definitions: Sequence[CaseDefinition],
    hot: dict[int, int],
    tasks: int = 1,
) -> DataFrame:
    """Return one cohort entry per ``definition_name``, cohort and subject.

    An entry runs from the earliest qualifying observed start to the end of its observation span.
    Records are partitioned by person across ``tasks``, and each rule is a range window over start dates.
    Duplicates do not affect any rule, so only hot keys are deduplicated, which bounds their row count
    by the date range.
    """
    rules = dict.fromkeys(
        rule for definition in definitions for rule in definition.rules
    )
    flag_columns = {rule: f"rule_{index}" for index, rule in enumerate(rules)}

    def with_rule_flags(
        df: DataFrame, record_type: str, predicate: str, *keys: str
    ) -> DataFrame:
        date_window = Window.partitionBy(*keys).orderBy(unix_date("starts"))
        frames = {
            rule: date_window.rangeBetween(rule.first_day, rule.last_day)
            for rule in rules
            if rule.record == record_type
        }
        has_match = {
            rule: count_if(expr(predicate)).over(frame) > 0
            for rule, frame in frames.items()
        }
        return df.withColumns(
            {flag_columns[rule]: has_match[rule] == rule.required for rule in has_match}
        )

    # Era rows are identified by a null cohort_definition_id.
    records = (
        get_episode_intervals(cohort)
        .unionByName(get_era_intervals(eras), allowMissingColumns=True)
        .select("person_id", "starts", "cohort_definition_id")
    )
    partitioned = repartition_by_keys(
        reduce_hot_keys(records, "person_id", lambda df: df.distinct()),
        tasks,
        "person_id",
    )
    episodes = with_rule_flags(
        partitioned, "era", "cohort_definition_id IS NULL", "person_id"
    ).dropna(subset="cohort_definition_id")
    candidates = with_rule_flags(
        episodes, "episode", "true", "person_id", "cohort_definition_id"
    )
    match_exprs = (
        f"if({' AND '.join(['true', *map(flag_columns.get, definition.rules)])}, '{definition.name}', NULL)"
        for definition in definitions
    )
    return (
        overlap_join(
            candidates, spans, ("starts", "starts"), SPAN_DATE_COLUMNS, hot, tasks
        )
        .selectExpr(
            "*",
            f"explode(array_compact(array({', '.join(match_exprs)}))) AS definition_name",
        )
        .groupBy(
            "definition_name",
            "cohort_definition_id",
            *alias_columns(subject_id="person_id"),
        )
        .agg(
            *alias_columns(
                cohort_start_date="min(starts)", cohort_end_date="min(span_end)"
            )
        )
    )
