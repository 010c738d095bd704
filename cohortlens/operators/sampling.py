"""Deterministic sampling. Draws hash the seed with an id, so they are independent of row order and cluster size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, posexplode

from cohortlens.functions.columns import alias_columns
from cohortlens.operators.cohorts import get_outcome_dates
from cohortlens.operators.observation import build_observation_spans
from cohortlens.operators.skew import add_row_numbers
from cohortlens.operators.strata import with_demographics
from cohortlens.sources.storage import checkpoint
from cohortlens.study import STUDY_WINDOW, StudyWindow

# For row numbering, each group is split into 2^10 slices by the leading bits of a hash.
_SLICE_SHIFT = 64 - 10
_MATCH_KEYS = ["gender_concept_id", "year_of_birth"]


def draw_stratified_sample(person: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample exactly one in ``one_in`` people, rounded up, per gender id and ``birth_decade``, with ``group_size``."""
    hashed = person.selectExpr(
        "person_id",
        "struct(gender_concept_id, year_of_birth - pmod(year_of_birth, 10) AS birth_decade) AS stratum",
        f"xxhash64({seed:d}L, person_id) AS lot",
    ).selectExpr("*", f"shiftright(lot, {_SLICE_SHIFT}) AS slice")
    return (
        add_row_numbers(hashed, ["stratum"], ["slice"], ["lot", "person_id"])
        .filter(f"position * {one_in:d} < group_size")
        .select("person_id", "stratum.*", "group_size")
    )


def estimate_cohort_size(sample: DataFrame, cohort: DataFrame) -> DataFrame:
    """Estimate the number of ``cohort`` subjects per stratum by scaling up a :func:`draw_stratified_sample` result."""
    subjects = cohort.selectExpr(
        "subject_id AS person_id", "true AS is_member"
    ).distinct()
    return (
        sample.join(subjects, "person_id", "left")
        .groupBy("gender_concept_id", "birth_decade")
        .agg(
            *alias_columns(
                people="max(group_size)",
                sampled_people="count(*)",
                estimated_cases="max(group_size) / count(*) * count(is_member)",
            )
        )
    )


def sample_without_replacement(
    population_size: str, sample_size: int, *seed_exprs: str
) -> Column:
    """Return an array of ``sample_size`` distinct indices below ``population_size``, sampled uniformly.

    A smaller population is returned in full. Each draw picks a rank among the remaining indices and
    converts it to an index by skipping those already drawn.
    """
    rank_expr = (
        f"pmod(xxhash64({', '.join(seed_exprs)}, draw), {population_size} - draw)"
    )
    next_index_expr = f"aggregate(sort_array(drawn), {rank_expr}, (number, taken) -> if(taken <= number, number + 1, number))"
    return expr(
        f"""aggregate(sequence(0L, least({population_size}, {sample_size:d}) - 1), CAST(array() AS array<bigint>),
                      (drawn, draw) -> array_append(drawn, {next_index_expr}))"""
    )


def sample_matched_controls(
    outcome: DataFrame,
    person: DataFrame,
    periods: DataFrame,
    controls_per_case: int,
    seed: int,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Sample ``controls_per_case`` controls from each observed case's risk set, matched on gender and birth year.

    An implicit interval tree avoids joining cases to all of their candidates. Each at-risk interval is
    split at its tree node: the day whose offset is divisible by the highest power of two. Segments on
    the same side of the same node share a bucket (the ``shelf`` column). They are nested, so when they
    are numbered by descending length, those that cover a given day come first. A day falls in one
    bucket per tree level. Its risk set is therefore about a dozen ranges of row numbers, and selecting
    a control takes only a random index and an equi-join.
    """
    origin_date = f"DATE'{window.start}'"
    spans = checkpoint(
        with_demographics(
            build_observation_spans(periods, window), person.dropna(subset=_MATCH_KEYS)
        )
        .join(get_outcome_dates(outcome), "person_id", "left")
        .filter("outcome_date IS NULL OR outcome_date >= span_start")
        .selectExpr(
            "person_id",
            *_MATCH_KEYS,
            f"datediff(span_start, {origin_date}) AS enters",
            f"datediff(least(span_end + 1, outcome_date), {origin_date}) AS leaves",
            "outcome_date <= span_end AS is_case",
        )
    )
    cases = spans.filter("is_case").selectExpr(
        "person_id AS case_id", *_MATCH_KEYS, "leaves AS day"
    )
    segments = _split_spans_at_tree_nodes(spans)
    tree_depth = ((window.end - window.start).days + 1).bit_length()
    sampled_positions = (
        cases.join(_build_risk_sets(cases, segments, tree_depth), [*_MATCH_KEYS, "day"])
        .select(
            "*",
            posexplode(
                sample_without_replacement(
                    "eligible", controls_per_case, f"{seed:d}L", "case_id"
                )
            ).alias("draw", "pick"),
        )
        .selectExpr(
            "*", "array_max(filter(ranges, range -> range.first_pick <= pick)) AS range"
        )
        .selectExpr("*", "range.shelf", "pick - range.first_pick AS position")
    )
    numbered_segments = add_row_numbers(
        segments.selectExpr(
            "*",
            "-length AS shortness",
            f"shiftright(xxhash64(control_id), {_SLICE_SHIFT}) AS slice",
        ),
        [*_MATCH_KEYS, "shelf"],
        ["shortness", "slice"],
        ["control_id"],
    )
    return sampled_positions.join(
        numbered_segments, [*_MATCH_KEYS, "shelf", "position"]
    ).selectExpr(
        "case_id",
        "draw + 1 AS control_no",
        f"{origin_date} + day AS index_date",
        "eligible",
        "control_id",
    )


def _split_spans_at_tree_nodes(spans: DataFrame) -> DataFrame:
    """Split each span ``[enters, leaves)`` at its node ``cut`` into left (``shelf = -cut``) and right (``cut``) segments."""
    return (
        spans.filter("enters < leaves")
        .selectExpr("*", "length(bin(enters ^ leaves)) - 1 AS level")
        .selectExpr("*", "shiftleft(shiftright(leaves, level), level) AS cut")
        .selectExpr(
            "person_id AS control_id",
            *_MATCH_KEYS,
            "stack(2, -cut, cut - enters, cut, leaves - cut) AS (shelf, length)",
        )
        .filter("length > 0")
    )


def _build_risk_sets(
    cases: DataFrame, segments: DataFrame, tree_depth: int
) -> DataFrame:
    """Return the risk set size (``eligible``) and per-bucket index ``ranges`` for each match group and case day."""
    probes = (
        cases.select(*_MATCH_KEYS, "day")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {tree_depth - 1})) AS level")
        .selectExpr("*", "shiftleft(shiftright(day, level) | 1, level) AS cut")
        .selectExpr(
            *_MATCH_KEYS,
            "day",
            "if(day < cut, -cut, cut) AS shelf",
            "if(day < cut, cut - day, day - cut + 1) AS length",
        )
    )
    segment_counts = segments.groupBy(*_MATCH_KEYS, "shelf", "length").agg(
        *alias_columns(pieces="count(*)")
    )
    length_desc_window = Window.partitionBy(*_MATCH_KEYS, "shelf").orderBy(
        desc("length")
    )
    bucket_offset_window = Window.partitionBy(*_MATCH_KEYS, "day").orderBy("shelf")
    return (
        probes.unionByName(segment_counts, allowMissingColumns=True)
        .withColumn("reaching", F.sum("pieces").over(length_desc_window))
        .filter("day IS NOT NULL AND reaching > 0")
        .withColumn(
            "first_pick", F.sum("reaching").over(bucket_offset_window) - col("reaching")
        )
        .groupBy(*_MATCH_KEYS, "day")
        .agg(
            *alias_columns(
                eligible="sum(reaching)",
                ranges="collect_list(struct(first_pick, shelf))",
            )
        )
    )
