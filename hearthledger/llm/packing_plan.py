"""Plan which chunk sizes share a sequence, and how often, using only a histogram of sizes.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Its cost depends on the window size, not the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]


def plan_packing(
    histogram: np.ndarray, depth: int = 3, step: int = 1
) -> list[tuple[Pattern, int]]:
    """Return size patterns and repeat counts that together use every chunk exactly once.

    ``histogram[size]`` is the chunk count for each size from 1; the last index is the window size.
    For the solver only, sizes are rounded up to a multiple of ``step``, which must divide the window.
    """
    binned_histogram = np.append(0, histogram[1:].reshape(-1, step).sum(axis=1))
    patterns, residual = _fill_rounded_patterns(
        solve_pattern_counts(binned_histogram, depth), histogram, step
    )
    return patterns + best_fit_decreasing(residual)


def unpack_underfilled_sequences(
    patterns: list[tuple[Pattern, int]], window: int, max_padding: float
) -> tuple[list[tuple[Pattern, int]], Counter[int]]:
    """Return the retained patterns and the counts, by size, of chunks to concatenate instead.

    Unpacks as few sequences as possible to keep padding within a ``max_padding`` fraction of the
    tokens, excluding the unused space in the final sequence.
    """
    total_tokens = sum(sum(pattern) * repeats for pattern, repeats in patterns)
    max_sequences = -(-(total_tokens + int(max_padding * total_tokens)) // window)
    excess_padding = (sum(repeats for _, repeats in patterns) - max_sequences) * window
    retained_patterns, unpacked_counts = [], Counter()
    for pattern, repeats in sorted(patterns, key=lambda entry: sum(entry[0])):
        padding = window - sum(pattern)
        n_unpacked = (
            min(repeats, -(-excess_padding // padding)) if excess_padding > 0 else 0
        )
        excess_padding -= n_unpacked * padding
        for size in pattern:
            unpacked_counts[size] += n_unpacked
        if n_unpacked < repeats:
            retained_patterns.append((pattern, repeats - n_unpacked))
    return retained_patterns, +unpacked_counts


def solve_pattern_counts(
    histogram: np.ndarray, depth: int
) -> list[tuple[Pattern, int]]:
    """Solve for the repeat counts of patterns of at most ``depth`` sizes that fill the window.

    Counts are rounded to integers, then capped by the number of available chunks.
    """
    window = len(histogram) - 1
    residual = histogram.copy()
    patterns = list(_enumerate_patterns(histogram > 0, window, window, depth))
    if not patterns:
        return []
    padded = np.array([pattern + (0,) * (depth - len(pattern)) for pattern in patterns])
    solution = solve_nnls(padded, histogram / histogram.max()) * histogram.max()
    selected_patterns = []
    for index in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        size_counts = Counter(patterns[index])
        repeats = min(
            round(solution[index]),
            *(int(residual[s]) // n for s, n in size_counts.items()),
        )
        if repeats:
            selected_patterns.append((patterns[index], repeats))
            np.subtract.at(residual, list(patterns[index]), repeats)
    return selected_patterns


def _fill_rounded_patterns(
    patterns: list[tuple[Pattern, int]], histogram: np.ndarray, step: int
) -> tuple[list[tuple[Pattern, int]], np.ndarray]:
    """Fill rounded patterns with the largest chunks that fit; also return the residual histogram."""
    filled_patterns, residual = [], histogram.copy()
    for pattern, repeats in patterns:
        while repeats:
            size_counts = Counter()
            for size_bin in pattern:
                size_counts[
                    next(
                        s
                        for s in range(size_bin * step, 0, -1)
                        if residual[s] > size_counts[s]
                    )
                ] += 1
            n_filled = min(
                repeats, *(int(residual[s]) // n for s, n in size_counts.items())
            )
            filled_patterns.append((tuple(size_counts.elements()), n_filled))
            np.subtract.at(residual, list(size_counts.elements()), n_filled)
            repeats -= n_filled
    return filled_patterns, residual


def _enumerate_patterns(
    is_available: np.ndarray, capacity: int, max_size: int, depth: int
) -> Iterator[Pattern]:
    """Yield all non-increasing tuples of up to ``depth`` available sizes summing to ``capacity``."""
    for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
        if is_available[size] and size == capacity:
            yield (size,)
        elif is_available[size]:
            yield from (
                (size, *rest)
                for rest in _enumerate_patterns(
                    is_available, capacity - size, size, depth - 1
                )
            )


def solve_nnls(patterns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the non-negative pattern weights whose size counts best approximate ``target``.

    Each row lists a pattern's sizes, padded with 0. Uses the Lawson-Hanson active-set method, which
    selects no more patterns than there are sizes, keeping the rounding error small. The inverse
    Gram matrix is updated incrementally as patterns enter and leave the active set.
    """
    active = np.empty(0, int)
    weights = np.empty(0)
    gram_inverse = np.empty((0, 0))

    def count_sizes(rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            rows.ravel(), np.repeat(repeats, rows.shape[1]), len(target)
        )
        return np.append(0.0, counts[1:])

    for _ in range(10 * len(target)):
        gains = (target - count_sizes(patterns[active], weights))[patterns.T].sum(
            axis=0
        )
        best_index = gains.argmax()
        column = count_sizes(patterns[[best_index]], np.ones(1))
        inner_products = column[patterns[active]].sum(axis=1)
        update_vector = np.append(gram_inverse @ inner_products, -1.0)
        schur_complement = column @ column - inner_products @ update_vector[:-1]
        if gains[best_index] < 1e-9 or schur_complement < 1e-9:
            break
        gram_inverse = np.pad(gram_inverse, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        active = np.append(active, best_index)
        weights = np.append(weights, 0.0)
        while True:
            residual = target - count_sizes(patterns[active], weights)
            step = gram_inverse @ residual[patterns[active]].sum(axis=1)
            infeasible = np.flatnonzero(weights + step < 0)
            if not len(infeasible):
                weights = weights + step
                break
            blocking_index = infeasible[
                np.argmin(weights[infeasible] / -step[infeasible])
            ]
            weights = np.maximum(
                weights + step * (weights[blocking_index] / -step[blocking_index]), 0
            )
            gram_inverse -= np.outer(
                gram_inverse[blocking_index],
                gram_inverse[blocking_index]
                / gram_inverse[blocking_index, blocking_index],
            )
            keep_mask = np.arange(len(active)) != blocking_index
            active = active[keep_mask]
            weights = weights[keep_mask]
            gram_inverse = gram_inverse[keep_mask][:, keep_mask]
    return np.bincount(active, weights, len(patterns))


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack chunks largest first into the fullest sequence they fit, batching identical sequences."""
    window = len(histogram) - 1
    by_capacity: defaultdict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for size in range(window, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            capacity = next(
                (free for free in range(size, window) if by_capacity[free]), window
            )
            pattern, n_available = (
                by_capacity[capacity].pop() if capacity < window else ((), remaining)
            )
            chunks_per_sequence = min(capacity // size, remaining)
            n_filled = min(n_available, remaining // chunks_per_sequence)
            if pattern and n_filled < n_available:
                by_capacity[capacity].append((pattern, n_available - n_filled))
            by_capacity[capacity - chunks_per_sequence * size].append(
                (pattern + (size,) * chunks_per_sequence, n_filled)
            )
            remaining -= chunks_per_sequence * n_filled
    return [
        entry for capacity in sorted(by_capacity) for entry in by_capacity[capacity]
    ]
