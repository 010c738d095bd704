"""Cutting-stock solver for a histogram of lengths, using column generation (Gilmore and Gomory, 1961).

The problem size depends only on the bin capacity, not on the number of documents in the histogram.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A cutting pattern: the item count per length in one bin, and the number of bins that use it."""

    items: dict[int, int]
    bins: int


def plan_patterns(
    histogram: dict[int, int], capacity: int, gap: float = 1e-4
) -> list[Pattern]:
    """Return patterns that pack exactly the items in ``histogram`` into a near-minimal number of bins.

    Item lengths must be between 1 and ``capacity``. The LP relaxation is solved to the relative optimality
    ``gap`` and rounded down. The residual demand, less than one bin per length, is packed greedily, longest first.
    """
    if not histogram:
        return []
    lengths, demand = (
        np.array(values, np.int64) for values in zip(*sorted(histogram.items()))
    )
    columns, bin_counts = solve_lp_relaxation(lengths, demand, capacity, gap)
    patterns = []

    def add_pattern(column: np.ndarray, max_bins: float) -> None:
        nonzero = np.flatnonzero(column)
        bins = int(min(max_bins, (demand[nonzero] // column[nonzero]).min()))
        if bins > 0:
            demand[nonzero] -= bins * column[nonzero]
            patterns.append(
                Pattern(
                    dict(zip(lengths[nonzero].tolist(), column[nonzero].tolist())), bins
                )
            )

    for column, bin_count in zip(columns, bin_counts):
        add_pattern(column, bin_count + 0.01)
    while demand.any():
        add_pattern(_build_greedy_pattern(lengths, demand, capacity), np.inf)
    return patterns


def solve_lp_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the patterns (one per row) and fractional bin counts that meet the demand.

    Uses the revised simplex method, starting from single-length patterns. Each iteration solves the pricing
    knapsack at the current dual prices and pivots in patterns with negative reduced cost. Stops once the
    objective is within ``gap`` of a proven lower bound: total length over capacity, or the best dual bound.
    """
    basis = np.diag(capacity // lengths)
    basis_inverse = np.diag(1 / (capacity // lengths))
    # Perturb the demand slightly to avoid degenerate ties, which could cause cycling.
    bin_counts = basis_inverse @ (
        demand * (1 + 1e-9 * np.random.default_rng(0).random(len(demand)))
    )
    lower_bound = lengths @ demand / capacity
    while bin_counts.sum() > lower_bound * (1 + gap):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(lengths, dual_prices, capacity)
        pattern_values = candidates @ dual_prices
        if pattern_values.max() <= 1 + _EPSILON:
            break
        lower_bound = max(lower_bound, bin_counts.sum() / pattern_values.max())
        entry_threshold = 1 + (pattern_values.max() - 1) / 4
        while pattern_values.max() > entry_threshold:
            entering = candidates[pattern_values.argmax()]
            basis[_pivot(basis_inverse, bin_counts, entering)] = entering
            pattern_values = candidates @ basis_inverse.sum(axis=0)
    return basis, bin_counts


def _pivot(
    basis_inverse: np.ndarray, bin_counts: np.ndarray, entering: np.ndarray
) -> int:
    """Pivot a pattern into the basis, updating the inverse and bin counts in place. Return the leaving row index."""
    nonzero = np.flatnonzero(entering)
    direction = basis_inverse[:, nonzero] @ entering[nonzero]
    ratios = np.divide(
        bin_counts,
        direction,
        out=np.full(len(bin_counts), np.inf),
        where=direction > _EPSILON,
    )
    leaving = int(ratios.argmin())
    pivot_row = basis_inverse[leaving] / direction[leaving]
    basis_inverse -= np.outer(direction, pivot_row)
    bin_counts -= ratios[leaving] * direction
    basis_inverse[leaving], bin_counts[leaving] = pivot_row, ratios[leaving]
    return leaving


def _solve_pricing_knapsack(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, using a single unbounded knapsack DP table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size in range(lengths[0], capacity + 1):
        num_fitting = np.searchsorted(lengths, size, side="right")
        values = dual_prices[:num_fitting] + best_value[size - lengths[:num_fitting]]
        item = values.argmax()
        if values[item] > 0:
            best_value[size], last_item[size] = values[item], item
    patterns = np.eye(len(lengths))
    remaining_capacity = capacity - lengths
    while len(active_rows := np.flatnonzero(last_item[remaining_capacity] >= 0)):
        items = last_item[remaining_capacity[active_rows]]
        patterns[active_rows, items] += 1
        remaining_capacity[active_rows] -= lengths[items]
    return patterns


def _build_greedy_pattern(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    column = np.zeros_like(demand)
    for item in np.flatnonzero(demand)[::-1]:
        column[item] = min(demand[item], capacity // lengths[item])
        capacity -= column[item] * lengths[item]
    return column
