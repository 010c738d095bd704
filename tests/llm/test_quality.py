"""Tests for quality metrics, filter policies and rule ablation."""

import pytest
from pyspark.sql.functions import lit

from cohortlens.llm import jobs, quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    Corpus,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, assert_results_equal
from tests.support.plans import get_formatted_plan


def test_metrics_match_hand_computed_values(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        f"{eight_gram} x {eight_gram} y",
        "a b c d e f g x a b c d e f g",
        "z " * 8,
        "z " * 9,
        "é😀 <b>\n\n \né😀 <b>\né😀 <b>\r\n \n",
    ]
    metrics_df = quality.compute_quality_metrics(
        make_documents(spark, enumerate(texts))
    )
    assert_rows_equal(
        metrics_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        [
            (0, 18, 18, 0, 0, 16),
            (1, 15, 15, 0, 0, 0),
            (2, 8, 8, 0, 0, 0),
            (3, 9, 9, 0, 0, 9),
            (4, 6, 15, 6, 1, 0),
        ],
    )


def test_base_rules_at_threshold_boundaries(spark):
    repeated_text = make_random_text(0, 15)
    texts = [
        make_random_text(1, 19),
        make_random_text(1, 20),
        f"{repeated_text} {make_random_text(2, 70)} {repeated_text}",
        f"{repeated_text} {make_random_text(2, 69)} {repeated_text}",
    ]
    verdicts_df = quality.apply_policy(
        quality.compute_quality_metrics(make_documents(spark, enumerate(texts))),
        quality.BASE_POLICY,
    )
    assert [row.kept for row in verdicts_df.collect()] == [False, True, True, False]


def test_job_metrics_match_reference_sql(spark, corpus, tmp_path):
    edge_case_corpus = Corpus.written(
        tmp_path,
        documents=make_documents(spark, enumerate(text for _, text in EDGE_CASE_ROWS)),
    )
    for source in (corpus, edge_case_corpus):
        expected = source.stated("base_quality_measurements")
        verdicts_df = jobs.quality_verdicts(spark, source.folder)
        assert_results_equal(verdicts_df.select(expected.column_names), expected)
        assert "Python" not in get_formatted_plan(
            verdicts_df
        ) and "Exchange" not in get_formatted_plan(verdicts_df)


def test_current_policy_drops_low_quality_and_keeps_clean_documents(spark, corpus):
    quality_labels = dict(corpus.rows("SELECT doc_id, quality FROM labels"))
    rows = [
        row
        for row in jobs.quality_verdicts(spark, corpus.folder).collect()
        if row.doc_id in quality_labels
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    passed_rows = [row for row in rows if not row.base_failed]
    assert sum(
        row.kept != quality_labels[row.doc_id] for row in passed_rows
    ) <= 0.01 * len(passed_rows)


def test_policies_and_ablation_require_only_failure_bitmask(spark):
    rule_a, rule_b, rule_c = (
        quality.QualityRule(bit, name, "false") for bit, name in enumerate("abc")
    )
    policy = quality.FilterPolicy(
        "trial", fatal=(rule_a,), minor=(rule_b, rule_c), tolerated=1
    )
    metrics_df = spark.createDataFrame(
        [(bitmask,) for bitmask in [0, 1, 1, 2, 3, 6, 7]], "failures long"
    )
    verdicts_df = quality.apply_policy(metrics_df, policy)
    assert [
        (row.failures, row.policy) for row in verdicts_df.filter("kept").collect()
    ] == [(0, "trial"), (2, "trial")]
    assert_rows_equal(
        quality.ablate_rules(metrics_df, policy),
        [("a", 4, 3, 0, 6), ("b", 4, 1, 0, 5), ("c", 2, 1, 2, 3)],
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.compute_quality_metrics(
            make_documents(spark, []),
            [quality.TOO_SHORT, quality.QualityRule(0, "other", "true")],
        )


def test_handles_edge_case_rows(spark):
    metrics_df = quality.compute_quality_metrics(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)).withColumn(
            "n_words", lit(99)
        )
    )
    rows = quality.apply_policy(metrics_df).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.kept for row in rows] == [False] * 9 + [True] and rows[0][1:] == rows[
        1
    ][1:]
    assert (
        quality.ablate_rules(
            quality.compute_quality_metrics(make_documents(spark, []))
        ).collect()
        == []
    )
