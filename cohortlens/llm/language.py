"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one binary classifier over hashed byte n-grams predicts each bit.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the nearest codeword, weighting each bit
by its training accuracy for that language, so predictions are robust to a few misclassified bits.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cohortlens.llm.batches import apply_text_kernel, to_bytes
from cohortlens.llm.frames import nest_columns, unnest_columns
from cohortlens.llm.learning import sample_balanced_by_label, logistic, minimize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Map ASCII digits, punctuation and control characters to spaces, since they carry no language signal.
_LETTERS_ONLY_TABLE = np.array(
    [b if b > 127 or chr(b) in string.ascii_letters else ord(" ") for b in range(256)],
    np.uint8,
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language classifier.

    ``code`` holds a +1/-1 codeword per language, ``weights`` the coefficients of the per-bit classifiers,
    and ``trust`` the decoding weight of each bit for each language.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: Column | str, min_margin: float = 0.2) -> Column:
        """Return a struct of ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

        A prediction is ambiguous if the runner-up scores within ``min_margin``. Ties are broken alphabetically.
        If the text is null or has no letters, or the model has no languages, the result is ``und`` with
        score 0 and ``ambiguous`` false.
        """

        def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labels = pa.array([*self.languages, UNDETERMINED])
            for texts in batches:
                is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
                    zero_copy_only=False
                ) & bool(self.languages)
                probs = np.pad(self._shares(texts), ((0, 0), (0, 2)))
                runner_up, best = np.sort(probs)[:, -2:].T
                predictions = labels.take(
                    np.where(is_classifiable, probs.argmax(axis=1), len(self.languages))
                )
                fields = [
                    predictions,
                    best * is_classifiable,
                    is_classifiable & (best - runner_up < min_margin),
                ]
                yield pa.StructArray.from_arrays(
                    fields, ["lang_pred", "score", "ambiguous"]
                )

        return apply_text_kernel(
            kernel, "struct<lang_pred: string, score: double, ambiguous: boolean>", text
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        margins = (
            compute_ngram_profiles(texts, len(self.weights) - 1) @ self.weights[:-1]
            + self.weights[-1]
        )
        return decode_margins(margins.astype(np.float64), self.code, self.trust)


def train_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    buckets: int = 4_096,
    l2_penalty: float = 1e-4,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_rows`` documents, sampled evenly across languages.

    Training holds ``max_rows * buckets`` floats in driver memory. Rows with a null id, text or language are
    ignored, and duplicate texts count once. A model trained on one language always predicts that language;
    a model trained on none predicts ``und``.
    """
    if not 1 <= buckets <= 1 << 16:
        raise ValueError("buckets must lie from 1 to 65,536")
    sample = sample_balanced_by_label(
        docs, docs.select("doc_id", col("lang").alias("label")), max_rows
    )
    label_names, profiles = _collect_profiles(sample, buckets)
    languages, labels = np.unique(label_names, return_inverse=True)
    codewords = build_codewords(len(languages))
    if not codewords.size:
        return LanguageModel(
            tuple(languages.tolist()), codewords, np.zeros((buckets + 1, 0)), codewords
        )

    mean_profile = profiles.mean(axis=0)
    profiles -= mean_profile
    weights = _fit_binary_classifiers(profiles, codewords[labels], l2_penalty)
    is_correct = (profiles @ weights[:-1] + weights[-1]) * codewords[labels] > 0
    accuracy = np.stack(
        [
            (is_correct[labels == n].sum(axis=0) + 1) / ((labels == n).sum() + 2)
            for n in range(len(codewords))
        ]
    )
    weights[-1] -= mean_profile @ weights[:-1]
    return LanguageModel(
        tuple(languages.tolist()),
        codewords,
        weights,
        accuracy / accuracy.mean(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` based on the full ``text``; see :meth:`LanguageModel.predict`.

    Preserves all rows and does not shuffle. Existing columns with these names are overwritten.
    """
    predictions = nest_columns(docs, prediction=model.predict("text", min_margin))
    return unnest_columns(
        predictions.select("row", "prediction.*"), "lang_pred", "score", "ambiguous"
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language. Any two codewords differ in more than half of their positions.

    Uses an exhaustive code (every binary split) for up to six languages, and rows of a Hadamard matrix for more.
    """
    rows = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        bits = np.arange(1, 1 << max(num_languages - 1, 0)) >> rows & 1
    else:
        bits = (
            np.bitwise_count(rows & np.arange(1, 1 << (num_languages - 1).bit_length()))
            & 1
        )
    return 2 * bits.astype(np.float32) - 1


def decode_margins(
    margins: np.ndarray, codewords: np.ndarray, bit_weights: np.ndarray
) -> np.ndarray:
    """Return per-language probabilities: the softmax of each codeword's negated, weighted logistic loss."""
    losses = (
        np.logaddexp(0, -margins) @ (bit_weights * (codewords > 0)).T
        + np.logaddexp(0, margins) @ (bit_weights * (codewords < 0)).T
    )
    exp_scores = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def compute_ngram_profiles(texts: pa.Array, buckets: int) -> np.ndarray:
    """Return log-scaled, L2-normalized counts of the hashed 1- to 4-byte n-grams in each lowercased text."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    # Pad each text with spaces on both sides so that n-grams never span two texts.
    padding = _MAX_NGRAM_LENGTH - 1
    data = np.insert(_LETTERS_ONLY_TABLE[data], np.repeat(offsets, padding), ord(" "))
    row_offsets = np.repeat(
        buckets * np.arange(len(texts), dtype=np.uint32), np.diff(offsets) + padding
    )
    counts = np.zeros(len(texts) * buckets, np.float32)
    ngram_hashes = np.zeros(len(row_offsets), np.uint32)
    has_letter = np.zeros(len(row_offsets), bool)
    for lag in range(_MAX_NGRAM_LENGTH):
        lagged_bytes = data[padding - lag : len(data) - lag]
        ngram_hashes = (ngram_hashes + lagged_bytes) * _HASH_FACTOR
        has_letter |= lagged_bytes != ord(" ")
        counts += np.bincount(
            row_offsets + ((ngram_hashes >> 16) * buckets >> 16),
            has_letter,
            len(counts),
        )
    profiles = np.log1p(counts).reshape(len(texts), buckets)
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def _collect_profiles(sample: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect a sample's labels and n-gram profiles in a deterministic order.

    Profiles come from :func:`compute_ngram_profiles` and are compressed for transfer to the driver.
    """

    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [
                    zlib.compress(profile, 1)
                    for profile in compute_ngram_profiles(texts, buckets)
                ],
                pa.binary(),
            )

    rows = sorted(
        sample.select(
            "example",
            "label",
            apply_text_kernel(kernel, "binary", "text").alias("profile"),
        ).collect()
    )
    profiles = np.empty((len(rows), buckets), np.float32)
    for profile, row in zip(profiles, rows):
        profile[:] = np.frombuffer(zlib.decompress(row.profile), np.float32)
    return np.array([row.label for row in rows], str), profiles


def _fit_binary_classifiers(
    profiles: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression per column of ``targets``. The last row returned holds the intercepts."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (profiles @ weights[:-1] + weights[-1]) * targets
        logit_grads = -targets * logistic(-margins) / len(targets)
        loss = np.logaddexp(0, -margins.astype(np.float64)).sum() / len(
            targets
        ) + l2_penalty / 2 * np.sum(weights[:-1] ** 2)
        return loss, np.vstack(
            [
                profiles.T @ logit_grads + l2_penalty * weights[:-1],
                logit_grads.sum(axis=0),
            ]
        )

    return minimize(
        objective,
        np.zeros((profiles.shape[1] + 1, targets.shape[1]), np.float32),
        tolerance=1e-4,
    )
