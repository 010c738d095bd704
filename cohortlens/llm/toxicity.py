"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a logistic regression on words and word stems. In labelled sentences, each identity term is
swapped for another, and any difference in score between the two versions is penalised. This keeps the model
from treating mentions of a group as toxic just because that group is often abused in the training data.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    lit,
    log,
    lower,
    split,
    sqrt,
    xxhash64,
)

from cohortlens.llm.batches import (
    flatten,
    array_from_buffers,
    apply_text_kernel,
    release_memory,
    split_row_ranges,
    split_words,
    to_bytes,
)
from cohortlens.llm.learning import sample_balanced_by_label, logistic, minimize
from cohortlens.sources.storage import checkpoint

# Terms for groups of people. Terms in the same tuple can be swapped without changing a text's toxicity.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "mexican",
        "indian",
        "chinese",
        "american",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("immigrants", "refugees", "citizens"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_PUNCTUATION_TO_SPACE_TABLE = np.array(
    [ord(" ") if chr(b) in string.punctuation else b for b in range(256)], np.uint8
)
_UNICODE_PUNCTUATION = "«»‹›“”„‘’¿¡…–—\u00a0"
_SLICE_BYTES = 4 << 20
# Weak L2 regularization toward a low base rate of toxicity keeps the weights finite when all labels are the same.
_PRIOR_LOGIT = -4.0
_RIDGE_PENALTY = 0.01
_TOLERANCE = 1e-3


class _Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], size)

    def transposed(self) -> "_Sparse":
        return _Sparse(self.columns, self.rows, self.values)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Fitted ``terms`` (stems, or whole words ending in a space) and ``weights`` for each term, the text length and the intercept."""

    terms: tuple[str, ...]
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the estimated probability that the full text is toxic. Null is scored as an empty string."""
        return self._predict(text, logistic)

    def logit(self, text: Column | str) -> Column:
        """Return the log odds of :meth:`score`."""
        return self._predict(text, np.asarray)

    def _predict(
        self, text: Column | str, activation: Callable[[np.ndarray], np.ndarray]
    ) -> Column:
        def kernel(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
            terms = pa.array(self.terms, pa.string())
            for texts in slices:
                yield pa.array(
                    activation(
                        _extract_features(texts, terms).times(self.weights, len(texts))
                    )
                )

        return apply_text_kernel(kernel, "double", text, _SLICE_BYTES)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    terms_per_step: int = 2_000,
    pairing: float = 1.0,
    sparsity: float = 0.5,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents that have a ``toxic`` label of 0 or 1 in ``labels``, joined on ``doc_id``.

    Candidate terms occur in at least two toxic texts and are overrepresented in toxic texts. Training uses an
    active set, starting with the ``terms_per_step`` strongest candidates. Spark then finds the remaining candidates
    that would lower the loss, and they are added in batches of that size until none is left. The driver therefore
    collects only the active terms' counts and at most ``max_rows`` sentence pairs, yet reaches the optimum over all terms.

    ``pairing`` weights the mean squared logit difference of the counterfactual pairs relative to the mean loss. Term
    weights are non-negative, so benign words cannot cancel out toxic ones. ``sparsity`` is the L1 penalty on the term
    weights, in units of one row's loss.

    Rows with a null id, text or label are ignored, duplicates count once, and a text with both labels counts
    toward both classes. Without toxic examples, every text scores near 0.
    """
    if terms_per_step < 1:
        raise ValueError("terms_per_step must be at least 1")
    valid_labels_df = labels.filter(col("toxic").cast("int").isin(0, 1)).selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    sample_df = sample_balanced_by_label(docs, valid_labels_df, max_rows)
    candidates_df = checkpoint(_find_candidate_terms(sample_df))
    pairs_df = checkpoint(
        build_counterfactual_pairs(sample_df, identity_terms, max_rows)
    )
    top_candidates = candidates_df.orderBy(desc("evidence"), "term").take(
        terms_per_step
    )
    active_terms, pruned_terms = [row.term for row in top_candidates], set()
    model = ToxicityModel((), np.array([0, _PRIOR_LOGIT]))
    while True:
        model = _refit(model, active_terms, sample_df, pairs_df, pairing, sparsity)
        release_memory()
        if not active_terms:
            return model
        active_terms_df = docs.sparkSession.createDataFrame(
            pa.table({"term": active_terms})
        )
        improving_terms_df = (
            _compute_term_gradients(model, sample_df, pairs_df, pairing)
            .withColumn("gain", (col("pull") - sparsity) / sqrt(1 + col("squares")))
            .filter(col("gain") > _TOLERANCE)
            .join(candidates_df, "term", "left_semi")
            .join(active_terms_df, "term", "left_anti")
        )
        terms_to_add = [
            row.term
            for row in improving_terms_df.orderBy(desc("gain"), "term").take(
                terms_per_step
            )
        ]
        if not terms_to_add:
            return model
        # Prune zero-weight terms from the active set, but each at most once, so that the loop terminates.
        terms_to_drop = set(active_terms) - set(model.terms) - pruned_terms
        pruned_terms |= terms_to_drop
        active_terms = [
            term for term in active_terms if term not in terms_to_drop
        ] + terms_to_add


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with the toxicity of the full ``text``. Keeps all rows and needs no shuffle."""
    return docs.withColumn("score", model.score("text"))


def build_counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]], max_rows: int
) -> DataFrame:
    """Return up to ``max_rows`` distinct sentences containing an identity term, as ``original`` and ``swapped`` columns."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
        if len(group) > 1
    }
    pattern = rf"\b(?:{'|'.join(map(re.escape, substitutes)) or '(?!)'})\b"

    def swap_identity_terms(sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())
        return re.sub(
            pattern,
            lambda match: substitutes[match[0]][
                sentence_hash % len(substitutes[match[0]])
            ],
            sentence,
        )

    def kernel(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sentences in slices:
            yield pa.array(
                [swap_identity_terms(sentence) for sentence in sentences.to_pylist()],
                pa.string(),
            )

    return (
        docs.select(explode(split(lower("text"), r"[.!?\n]+")).alias("original"))
        .filter(
            exists(
                split("original", r"[^\p{L}\p{N}]+"),
                lambda word: word.isin(list(substitutes)),
            )
        )
        .distinct()
        .orderBy(xxhash64("original"))
        .limit(max_rows)
        .withColumn("swapped", apply_text_kernel(kernel, "string", "original"))
    )


def _find_candidate_terms(sample_df: DataFrame) -> DataFrame:
    """Return each ``term`` that is overrepresented in toxic texts, with its log-likelihood ratio as ``evidence``."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_row_ranges(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                counts, terms = _count_terms(batch["text"][start:end])
                toxic_counts = np.bincount(
                    counts.columns,
                    batch["label"][start:end].to_numpy()[counts.rows],
                    len(terms),
                )
                doc_counts = np.bincount(counts.columns, minlength=len(terms))
                yield pa.record_batch(
                    {
                        "term": terms,
                        "toxic": toxic_counts.astype(np.int64),
                        "seen": doc_counts,
                    }
                )

    toxic_rate = sample_df.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return sample_df.selectExpr("text AS term", "0D AS evidence").limit(0)
    toxic_count = col("toxic")
    doc_count = col("seen")
    evidence = toxic_count * log(toxic_count / (doc_count * toxic_rate))
    evidence += coalesce(
        (doc_count - toxic_count)
        * log((doc_count - toxic_count) / (doc_count * (1 - toxic_rate))),
        lit(0),
    )
    return (
        sample_df.select("text", "label")
        .mapInArrow(count_document_frequencies, "term string, toxic long, seen long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .filter((toxic_count >= 2) & (toxic_count > doc_count * toxic_rate))
        .select("term", evidence.alias("evidence"))
    )


def _compute_term_gradients(
    model: ToxicityModel, sample_df: DataFrame, pairs_df: DataFrame, pairing: float
) -> DataFrame:
    """Return each ``term`` with its negative loss gradient (``pull``) and its sum of squared feature values (``squares``)."""

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_row_ranges(
                pc.binary_length(batch[0]).to_numpy(), _SLICE_BYTES
            ):
                yield batch[start:end]
            release_memory()

    def compute_logits(texts: pa.Array) -> np.ndarray:
        return _extract_features(texts, pa.array(model.terms, pa.string())).times(
            model.weights, len(texts)
        )

    def aggregate_by_term(
        texts: pa.Array, residual: np.ndarray, labelled: bool
    ) -> pa.RecordBatch:
        counts, terms = _count_terms(texts)
        values = np.log1p(counts.values)
        negative_gradient = np.bincount(
            counts.columns, values * residual[counts.rows], len(terms)
        )
        sum_of_squares = np.bincount(counts.columns, values**2 * labelled, len(terms))
        return pa.record_batch(
            {
                "term": terms,
                "pull": negative_gradient.astype(float),
                "squares": sum_of_squares.astype(float),
            }
        )

    def compute_example_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            residual = batch["label"].to_numpy() - logistic(
                compute_logits(batch["text"])
            )
            yield aggregate_by_term(
                batch["text"],
                batch["weight"].to_numpy() / mean_weight * residual,
                labelled=True,
            )

    def compute_pair_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            penalty_gradient = (
                2
                * pairing
                * row_count
                / pair_count
                * (compute_logits(batch["original"]) - compute_logits(batch["swapped"]))
            )
            yield aggregate_by_term(
                batch["original"], -penalty_gradient, labelled=False
            )
            yield aggregate_by_term(batch["swapped"], penalty_gradient, labelled=False)

    # Score texts and count their terms in the same UDF. Each additional Python step in a task would start
    # its own worker, which then holds executor memory for the rest of the session.
    row_count, mean_weight = sample_df.agg(count("*"), avg("weight")).first()
    schema = "term string, pull double, squares double"
    gradients_df = sample_df.select("text", "label", "weight").mapInArrow(
        compute_example_gradients, schema
    )
    if pair_count := pairs_df.count():
        gradients_df = gradients_df.union(
            pairs_df.mapInArrow(compute_pair_gradients, schema)
        )
    return gradients_df.groupBy("term").agg(
        F.sum("pull").alias("pull"), F.sum("squares").alias("squares")
    )


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[_Sparse, pa.Array]:
    """Return the document-term count matrix and its vocabulary: ``terms`` if given, otherwise all terms in ``texts``."""
    data, offsets = to_bytes(texts)
    rows, codes, words = split_words(
        array_from_buffers(_PUNCTUATION_TO_SPACE_TABLE[data], offsets, pa.string())
    )
    words = pc.utf8_trim(pc.utf8_lower(words), _UNICODE_PUNCTUATION)
    lengths = pc.utf8_length(words).to_numpy()
    stems = [
        pc.if_else(lengths >= n, pc.utf8_slice_codeunits(words, 0, n), None)
        for n in _STEM_LENGTHS
    ]
    forms = pa.concat_arrays([pc.binary_join_element_wise(words, "", " "), *stems])
    terms = pc.unique(forms).drop_null() if terms is None else terms
    term_ids = (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), len(words))
    )
    in_vocabulary = (term_ids >= 0).any(axis=0)[codes]
    matched_ids = term_ids[:, codes[in_vocabulary]]
    flat_indices, counts = np.unique(
        (rows[in_vocabulary] * len(terms) + matched_ids)[matched_ids >= 0],
        return_counts=True,
    )
    return _Sparse(*np.divmod(flat_indices, max(len(terms), 1)), counts), terms


def _extract_features(texts: pa.Array, terms: pa.Array) -> _Sparse:
    """Build the feature matrix: log1p of the term counts, log1p of the text length in kilobytes, and an intercept."""
    counts, _ = _count_terms(texts, terms)
    rows = np.arange(len(texts))
    kilobytes = pc.binary_length(texts).to_numpy() / 1000
    return _Sparse(
        np.concatenate([counts.rows, rows, rows]),
        np.concatenate(
            [
                counts.columns,
                np.full_like(rows, len(terms)),
                np.full_like(rows, len(terms) + 1),
            ]
        ),
        np.concatenate(
            [np.log1p(counts.values), np.log1p(kilobytes), np.ones(len(rows))]
        ),
    )


def _feature_column(text_col: str, terms: list[str]) -> Column:
    def kernel(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            rows, columns, values = _extract_features(
                texts, pa.array(terms, pa.string())
            )
            order = np.argsort(rows, kind="stable")
            fields = [columns[order].astype(np.int32), values[order].astype(np.float32)]
            offsets = np.searchsorted(rows[order], np.arange(len(texts) + 1))
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, ["column", "value"])
            )

    return apply_text_kernel(
        kernel, "array<struct<column: int, value: float>>", text_col, _SLICE_BYTES
    )


def _to_sparse_matrix(features: pa.ChunkedArray) -> _Sparse:
    entries, offsets = flatten(features.combine_chunks())
    columns, values = (field.to_numpy() for field in entries.flatten())
    return _Sparse(
        np.repeat(np.arange(len(features)), np.diff(offsets)),
        columns.astype(np.intp),
        values,
    )


def _refit(
    model: ToxicityModel,
    terms: list[str],
    sample_df: DataFrame,
    pairs_df: DataFrame,
    pairing: float,
    sparsity: float,
) -> ToxicityModel:
    """Fit a model on ``terms``, warm-starting from ``model``. Only terms with a non-zero weight are kept."""
    example_features_df = sample_df.select(
        "example", "label", "weight", _feature_column("text", terms).alias("features")
    )
    pair_features_df = pairs_df.select(
        *(_feature_column(name, terms).alias(name) for name in pairs_df.columns)
    )
    previous_weights = dict(zip(model.terms, model.weights))
    initial_weights = np.append(
        [previous_weights.get(term, 0.0) for term in terms], model.weights[-2:]
    )
    weights = _fit_weights(
        example_features_df.toArrow().sort_by("example"),
        pair_features_df.toArrow(),
        initial_weights,
        pairing,
        sparsity,
    )
    nonzero_indices = np.flatnonzero(weights[: len(terms)])
    return ToxicityModel(
        tuple(terms[i] for i in nonzero_indices),
        np.concatenate([weights[nonzero_indices], weights[len(terms) :]]),
    )


def _fit_weights(
    examples: pa.Table,
    pairs: pa.Table,
    initial_weights: np.ndarray,
    pairing: float,
    sparsity: float,
) -> np.ndarray:
    """Minimize the logistic loss plus the counterfactual logit pairing, L1 and L2 penalties."""
    labels = examples["label"].to_numpy()
    num_features = len(initial_weights)
    num_terms = len(initial_weights) - 2
    prior_weights = np.append(np.zeros(num_terms + 1), _PRIOR_LOGIT)
    if not len(labels):
        return prior_weights
    sample_weights = (
        examples["weight"].to_numpy() / examples["weight"].to_numpy().mean()
    )
    features, original, swapped = (
        _to_sparse_matrix(column)
        for column in (examples["features"], pairs["original"], pairs["swapped"])
    )
    feature_diffs = _Sparse(
        *map(np.concatenate, zip(original, swapped._replace(values=-swapped.values)))
    )
    pair_weight = pairing * len(labels) / max(len(pairs), 1)
    l1_penalties = np.append(np.full(num_terms, sparsity), [0, 0])
    # Precondition so that frequent and rare terms are on the same scale; otherwise convergence is very slow.
    scale = 1 / np.sqrt(
        1 + np.bincount(features.columns, features.values**2, num_features)
    )

    def objective(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scale
        logits = features.times(weights, len(labels))
        logit_diffs = feature_diffs.times(weights, len(pairs))
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + pair_weight * logit_diffs @ logit_diffs
        )
        loss += l1_penalties @ weights + _RIDGE_PENALTY / 2 * np.sum(
            (weights - prior_weights) ** 2
        )
        gradient = features.transposed().times(
            sample_weights * (logistic(logits) - labels), num_features
        )
        gradient += (
            feature_diffs.transposed().times(
                2 * pair_weight * logit_diffs, num_features
            )
            + l1_penalties
            + _RIDGE_PENALTY * (weights - prior_weights)
        )
        return loss, gradient * scale

    return scale * minimize(
        objective,
        initial_weights / scale,
        _TOLERANCE,
        lowest=np.append(np.zeros(num_terms), [-np.inf, -np.inf]),
    )
