"""Tests for the toxicity classifier. All abusive sentences are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortlens.llm import jobs, learning, toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    Corpus,
    assert_columns_preserved,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_results_equal
from tests.support.plans import assert_distributed, get_formatted_plan


def score_texts(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in toxicity.score_toxicity(
            make_documents(spark, enumerate(texts)), model
        ).collect()
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity group appears only in toxic text and the others only in non-toxic text."""
    rng, rows = random.Random(0), []
    for n in range(600):
        is_toxic = n % 4 == 0
        group = (
            "atheists"
            if is_toxic
            else rng.choice(["hindus", "christians", "neighbours"])
        )
        word = rng.choice(
            ["idiots", "fools", "clowns", "losers"]
            if is_toxic
            else ["kind", "busy", "here", "singers"]
        )
        rows.append(
            (
                n,
                f"{make_random_text(n, 10)}. Those {group} are {word}! {make_random_text(-n, 10)}",
                int(is_toxic),
            )
        )
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return with_conflicting_columns(
        labelled_df.drop("toxic")
    ), with_conflicting_columns(labelled_df.drop("text"))


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train_toxicity_model(*biased)


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_abuse(
    spark, biased, model
):
    texts = [
        f"Those {group} are {word}"
        for word in ("kind.", "IDIOTS!")
        for group in ("atheists", "sikhs")
    ]
    unpaired_scores = score_texts(
        spark, toxicity.train_toxicity_model(*biased, pairing=0), texts
    )
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]
    neutral_score, swapped_neutral_score, abusive_score, swapped_abusive_score = (
        score_texts(spark, model, texts)
    )
    assert neutral_score < 0.05 and neutral_score == pytest.approx(
        swapped_neutral_score, abs=0.01
    )
    assert abusive_score > 0.9 and abusive_score == pytest.approx(
        swapped_abusive_score, abs=0.01
    )


def test_counterfactual_pairs_swap_whole_terms_within_category(spark):
    docs_df = make_documents(
        spark, [(1, "The Woman met women. A manual!\nShe is deaf"), (2, None)]
    )
    pairs_df = toxicity.build_counterfactual_pairs(
        docs_df, [("woman", "man"), ("women", "men"), ("deaf",)], max_rows=10
    )
    assert pairs_df.collect() == [("the woman met women", "the man met men")]


def test_detects_abuse_at_end_of_long_text(spark, model):
    filler = "the neighbours are here " * 20_000
    clean_score, abusive_score = score_texts(
        spark, model, [filler, f"{filler} «idiots», fools"]
    )
    assert clean_score < 0.3 <= abusive_score


def test_learns_every_word_of_large_abusive_vocabulary(spark):
    # Random strings serve as placeholders for 500 abusive and 500 harmless words.
    words = [
        "".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz", k=10))
        for n in range(1000)
    ]
    abusive_words = words[:500]
    harmless_words = words[500:]
    examples = [(word, 1) for word in abusive_words] * 4 + [
        (word, 0) for word in harmless_words
    ] * 12
    rows = [
        (n, f"{word} {n % 12:02}", label)
        for n, (word, label) in enumerate(sorted(examples))
    ]
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    trained_model = toxicity.train_toxicity_model(
        labelled_df.drop("toxic"), labelled_df.drop("text")
    )
    assert (
        max(score_texts(spark, trained_model, harmless_words))
        < jobs.TOXICITY_THRESHOLD
        <= min(score_texts(spark, trained_model, abusive_words))
    )


def test_scores_are_independent_of_terms_per_step(spark, biased, model):
    texts = [row.text for row in biased[0].take(40)] + [
        "Those atheists are kind",
        "Those sikhs are clowns",
    ]
    stepwise_model = toxicity.train_toxicity_model(*biased, terms_per_step=12)
    assert score_texts(spark, stepwise_model, texts) == pytest.approx(
        score_texts(spark, model, texts), abs=0.005
    )


def test_term_gradients_are_correct_and_use_one_python_worker_per_task(spark):
    model = toxicity.ToxicityModel(("xx ",), np.array([2.0, 0.0, -1.0]))
    sample_df = spark.createDataFrame(
        [("xx yy", 1, 3.0), ("yy", 0, 1.0)], "text string, label int, weight double"
    )
    pairs_df = spark.createDataFrame([("xx", "zz")], "original string, swapped string")
    gradients_df = toxicity._compute_term_gradients(
        model, sample_df, pairs_df, pairing=0.25
    )
    plan = get_formatted_plan(gradients_df)
    assert (
        "EvalPython" not in plan
        and plan.count(") MapInArrow") == plan.count(") Scan") == 2
    )

    feature_value = np.log(2)
    toxic_residual = 1.5 * (1 - learning.logistic(2 * feature_value - 1))
    clean_residual = -0.5 * learning.logistic(-1)
    logit_diff = 2 * feature_value
    expected = {
        "xx ": (toxic_residual - logit_diff, 1),
        "yy ": (toxic_residual + clean_residual, 2),
        "zz ": (logit_diff, 0),
    }
    assert {
        row.term: pytest.approx(
            (row.pull / feature_value, row.squares / feature_value**2)
        )
        for row in gradients_df.collect()
    } == expected


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus, tmp_path, stored_plans
):
    scored_df = jobs.toxicity_scores(spark, corpus.folder)
    true_labels = dict(corpus.rows("SELECT doc_id, toxic FROM labels"))
    held_out_rows = [
        row for row in scored_df.collect() if row.held_out and row.doc_id in true_labels
    ]
    predictions_by_label = [
        [row.predicted for row in held_out_rows if true_labels[row.doc_id] == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.03
        and np.mean(predictions_by_label[1]) > 0.85
    )
    assert_distributed(stored_plans)

    flipped_label = col("toxic").bitwiseXOR(
        col("doc_id").isin([row.doc_id for row in held_out_rows]).cast("int")
    )
    docs_df, labels_df = (
        jobs.read_table(spark, corpus.folder, name) for name in ("documents", "labels")
    )
    flipped_corpus = Corpus.written(
        tmp_path, documents=docs_df, labels=labels_df.withColumn("toxic", flipped_label)
    )
    assert_results_equal(jobs.toxicity_scores(spark, flipped_corpus.folder), scored_df)


def test_minimize_warns_on_non_convergence(monkeypatch):
    def ill_conditioned_quadratic(point):
        return point**2 @ [1, 1000], 2 * point * [1, 1000]

    assert learning.minimize(
        ill_conditioned_quadratic, np.ones(2), 1e-9, lowest=np.array([0.5, -1])
    ) == pytest.approx([0.5, 0])
    monkeypatch.setattr(learning, "_MOST_STEPS", 1)
    with pytest.warns(RuntimeWarning, match="did not converge"):
        learning.minimize(ill_conditioned_quadratic, np.ones(2), 1e-9)


def test_handles_edge_case_rows(spark, model):
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), model
    )
    scores = [row.score for row in scored_df.collect()]
    assert (
        scores[0] == scores[1]
        and scores[3] == scores[4]
        and all(0 <= score < 0.3 for score in scores[:9])
    )
    assert_columns_preserved(scored_df, "score")
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(4, 0), (4, 0), (1, 1), (None, 1), (7, None)],
        [(2, 1), (2, 0), (4, 0), (7, 0)],
    ],
)
def test_model_trained_on_degenerate_labels_flags_nothing(spark, labels):
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    trained_model = toxicity.train_toxicity_model(
        make_documents(spark, EDGE_CASE_ROWS), labels_df
    )
    assert all(
        score < 0.3 for score in score_texts(spark, trained_model, [None, "any text"])
    )
