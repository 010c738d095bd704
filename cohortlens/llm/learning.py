"""Shared classifier training utilities: class-balanced sampling and loss minimization."""

import warnings
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from cohortlens.operators.skew import broadcast_if_small
from cohortlens.sources.storage import checkpoint

_MOST_STEPS = 5_000
_LOSS_HISTORY_SIZE = 10


def sample_balanced_by_label(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct texts with their ``label``, roughly balanced across labels.

    ``labels`` must have ``doc_id`` and ``label``; rows with a null in either are ignored, as are null texts.
    Sampling hashes the id, so it is deterministic. ``weight`` is the number of labelled rows that each
    sampled row represents.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = checkpoint(labels.groupBy("label").count())
    rows_per_label = max_rows / max(label_counts.count(), 1)
    sampled_labels = (
        labels.join(broadcast_if_small(label_counts), "label")
        .withColumn("weight", greatest(col("count") / rows_per_label, lit(1.0)))
        .withColumn(
            "lot", shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * col("weight")
        )
        .filter("lot < 1")
        .select("doc_id", "label", "weight", "lot")
        .distinct()
    )
    examples = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_small(checkpoint(sampled_labels)), "doc_id")
        .groupBy("text", "label", "weight")
        .agg(F.min("lot").alias("lot"))
        .withColumn("example", xxhash64("text", "label"))
    )
    examples = checkpoint(examples)
    selected_keys = (
        examples.select("lot", "example")
        .orderBy("lot", "example")
        .limit(max_rows)
        .select("example")
    )
    return examples.join(broadcast(selected_keys), "example", "left_semi").drop("lot")


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    tolerance: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize a smooth convex function subject to ``x >= lowest``, using the spectral projected gradient method.

    ``objective`` returns the loss and its gradient. Stops when no component of the projected gradient
    exceeds ``tolerance``, and warns if it fails to converge.
    """
    x, step_size = start, 1.0
    loss, gradient = objective(x)
    losses = [loss]
    for _ in range(_MOST_STEPS):
        if np.abs(np.maximum(x - gradient, lowest) - x).max(initial=0) <= tolerance:
            return x
        delta = np.maximum(x - step_size * gradient, lowest) - x
        max_recent_loss = max(losses[-_LOSS_HISTORY_SIZE:])
        while (trial := objective(x + delta))[0] > max_recent_loss + 1e-4 * np.vdot(
            gradient, delta
        ):
            delta = delta / 2
        curvature = np.vdot(delta, trial[1] - gradient)
        step_size = float(np.vdot(delta, delta) / curvature) if curvature > 0 else 1.0
        x, (loss, gradient) = x + delta, trial
        losses.append(loss)
    warnings.warn(
        f"the fit did not converge in {_MOST_STEPS} steps", RuntimeWarning, stacklevel=2
    )
    return x


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
