"""Plan sequence packing from a length histogram as a cutting stock problem (Gilmore and Gomory, 1961).

A pattern is a multiset of lengths that fit in one sequence. A linear program chooses how often to use each pattern.
It is solved by column generation, with a knapsack subproblem over the dual prices. The cost depends on the sequence
capacity, not on the number of documents.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Stop once the objective is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 2e-4
_MAX_ROUNDS = 60
_PIVOTS_PER_ROUND = 64
_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A packing pattern for `repeats` sequences, each containing `counts[length]` items of each length."""

    counts: Mapping[int, int]
    repeats: int


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_sizes: int = 512
) -> list[Pattern]:
    """Return patterns that together pack exactly `histogram[length]` items of each length from 1 to `capacity`.

    The linear program has one constraint per size, so lengths are rounded up into at most `max_sizes` buckets.
    """
    bucket_width = -(-capacity // max_sizes)
    scaled_capacity = capacity // bucket_width
    buckets = defaultdict(Counter)
    for length, count in sorted(histogram.items()):
        buckets[min(-(-length // bucket_width), scaled_capacity)][length] = count
    if not buckets:
        return []
    sizes = np.array(list(buckets))
    demand = np.array([lengths.total() for lengths in buckets.values()])
    plan = []
    for column, repeats in _round_solution(
        *solve_relaxation(sizes, demand, scaled_capacity),
        sizes,
        demand,
        scaled_capacity,
    ):
        plan += _assign_lengths(np.repeat(sizes, column).tolist(), repeats, buckets)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional usage counts that meet `demand` with the fewest sequences.

    Solves the LP relaxation with the revised simplex method. Every basis is feasible, so it can stop after any round.
    """
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    basis, usage = _greedy_basis(
        sizes,
        demand + np.random.default_rng(0).uniform(1e-7, 1e-6, len(sizes)),
        capacity,
    )
    # Starting Spark forks the process. OpenBLAS may then deadlock in an inversion unless a matmul restarts its threads.
    np.matmul(np.ones((256, 256)), np.ones((256, 256)))
    inverse = np.linalg.inv(basis.T)
    dual_prices = inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_ROUNDS):
        columns = _best_patterns(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (columns @ dual_prices).max())
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        norms = np.linalg.norm(columns @ inverse.T, axis=1)
        for _ in range(_PIVOTS_PER_ROUND):
            gains = columns @ dual_prices - 1
            entering = np.argmax(gains / norms)
            if gains[entering] <= _EPSILON:
                break
            nonzero = np.flatnonzero(columns[entering])
            direction = inverse[:, nonzero] @ columns[entering, nonzero]
            candidate_rows = np.flatnonzero(direction > 1e-7)
            leaving = candidate_rows[
                np.argmin(usage[candidate_rows] / direction[candidate_rows])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step_size = usage[leaving] / direction[leaving]
            changed_rows = np.flatnonzero(np.abs(direction) > 1e-13)
            inverse[changed_rows] -= direction[changed_rows, None] * pivot_row
            usage = np.maximum(usage - step_size * direction, 0)
            basis[leaving], inverse[leaving], usage[leaving] = (
                columns[entering],
                pivot_row,
                step_size,
            )
            dual_prices = dual_prices - gains[entering] * pivot_row
    return basis.astype(np.int64), usage


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis: fill each pattern with the largest remaining sizes and use it until one is exhausted."""
    basis = np.zeros((len(sizes), len(sizes)))
    usage = np.zeros(len(sizes))
    remaining = demand.copy()
    is_active = np.ones(len(sizes), bool)
    for index, pattern in enumerate(basis):
        free_space = capacity
        while len(candidates := np.flatnonzero(is_active & (sizes <= free_space))):
            pattern[candidates[-1]], free_space = divmod(
                free_space, sizes[candidates[-1]]
            )
        nonzero = np.flatnonzero(pattern)
        bottleneck = nonzero[np.argmin(remaining[nonzero] / pattern[nonzero])]
        usage[index], is_active[bottleneck] = (
            remaining[bottleneck] / pattern[bottleneck],
            False,
        )
        remaining = np.maximum(remaining - usage[index] * pattern, 0)
    return basis, usage


def _best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using an unbounded knapsack. `sizes` must be ascending."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for space, num_candidates in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        if num_candidates:
            candidate_values = (
                values[space - sizes[:num_candidates]] + dual_prices[:num_candidates]
            )
            best = candidate_values.argmax()
            if candidate_values[best] > values[space - 1]:
                values[space], patterns[space] = (
                    candidate_values[best],
                    patterns[space - sizes[best]],
                )
                patterns[space, best] += 1
            else:
                values[space], patterns[space] = values[space - 1], patterns[space - 1]
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _round_solution(
    columns: np.ndarray,
    usage: np.ndarray,
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> Iterator[tuple[np.ndarray, int]]:
    """Round the usage down, then pack the remainder (under one sequence per pattern) with best-fit decreasing."""
    remaining = demand.copy()
    for column, fractional_repeats in zip(columns, usage):
        repeats = min(
            int(fractional_repeats + 1e-4),
            int((remaining[column > 0] // column[column > 0]).min()),
        )
        if repeats:
            remaining -= repeats * column
            yield column, repeats
    items = np.repeat(np.arange(len(sizes)), remaining)[::-1]
    free_space = np.full(len(items), capacity)
    bins = defaultdict(list)
    for item in items:
        best_bin = np.where(
            free_space >= sizes[item], free_space, capacity + 1
        ).argmin()
        free_space[best_bin] -= sizes[item]
        bins[best_bin].append(item)
    yield from (
        (np.bincount(bin_items, minlength=len(sizes)), 1) for bin_items in bins.values()
    )


def _assign_lengths(
    slot_sizes: list[int], repeats: int, buckets: Mapping[int, Counter]
) -> Iterator[Pattern]:
    """Replace a pattern's bucketed sizes with actual lengths, decrementing their counts in `buckets` in place."""
    while repeats:
        assigned = Counter()
        for size in slot_sizes:
            assigned[
                size,
                next(
                    length
                    for length, remaining in buckets[size].items()
                    if remaining > assigned[size, length]
                ),
            ] += 1
        pattern_repeats = min(
            repeats,
            *(
                buckets[size][length] // count
                for (size, length), count in assigned.items()
            ),
        )
        for (size, length), count in assigned.items():
            buckets[size][length] -= pattern_repeats * count
        repeats -= pattern_repeats
        yield Pattern(
            {length: count for (_, length), count in assigned.items()}, pattern_repeats
        )
