"""NumPy kernels for the three sequential algorithms, where each step depends on the previous one.

They run on executors, on bounded-size groups that Spark has already aggregated and sorted. The
module is pickled by value, so executors need NumPy but do not need this package installed.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from tripwatch.functions.numbers import TOLERANCE

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flag_against_clean_baseline(
    values: np.ndarray, offsets: np.ndarray, window: int, min_history: int, k: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flag outliers against a rolling baseline that excludes previously flagged points.

    Returns each point's baseline size, baseline mean and outlier flag. The mean is NaN when the
    baseline has fewer than ``min_history`` points.

    ``values`` holds concatenated series, delimited by ``offsets``. The loop is vectorised across
    series, so it runs once per position rather than once per point.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    counts = np.zeros(len(values), np.int32)
    means = np.full(len(values), np.nan)
    flags = np.zeros(len(values), bool)
    for position in range(1, lengths.max(initial=0)):
        current_idx = starts[lengths > position] + position
        window_idx = current_idx[:, None] - np.arange(min(position, window), 0, -1)
        counts[current_idx] = (~flags[window_idx]).sum(axis=1)
        has_min_history = counts[current_idx] >= min_history
        current_idx = current_idx[has_min_history]
        window_idx = window_idx[has_min_history]
        baseline = values[window_idx]
        is_inlier = ~flags[window_idx]
        # Clip to [min, max] so that the mean of a constant baseline has no rounding error.
        mean = baseline.mean(axis=1, where=is_inlier).clip(
            baseline.min(axis=1, where=is_inlier, initial=np.inf),
            baseline.max(axis=1, where=is_inlier, initial=-np.inf),
        )
        stddev = baseline.std(axis=1, where=is_inlier, ddof=1, mean=mean[:, None])
        means[current_idx] = mean
        flags[current_idx] = np.abs(values[current_idx] - mean) > k * stddev + TOLERANCE
    return counts, means, flags


def find_level_shifts(
    values: np.ndarray, min_points: int, max_cost_ratio: float
) -> list[tuple[int, float, float]]:
    """Detect change points by binary segmentation.

    Returns each change point's position and the means of the final segments before and after it.
    """
    change_points, stack = [], [(0, len(values))]
    while stack:
        start, end = stack.pop()
        split = _find_best_split(values[start:end], min_points, max_cost_ratio)
        if split is not None:
            change_points.append(start + split)
            stack += [(start, start + split), (start + split, end)]
    change_points.sort()
    means = [float(segment.mean()) for segment in np.split(values, change_points)]
    return list(zip(change_points, means, means[1:]))


def _find_best_split(
    segment: np.ndarray, min_points: int, max_cost_ratio: float
) -> int | None:
    size = len(segment)
    if size < 2 * min_points or segment.min() == segment.max():
        return None
    # Subtract the first value before centring to keep precision for small changes in large values.
    centred = segment - segment[0]
    centred -= centred.mean()
    cost = np.square(centred).sum()
    left_sizes = np.arange(min_points, size - min_points + 1)
    split_costs = cost - centred.cumsum()[left_sizes - 1] ** 2 * size / (
        left_sizes * (size - left_sizes)
    )
    first_best_idx = np.argmax(split_costs <= split_costs.min() + TOLERANCE * cost)
    return (
        int(left_sizes[first_best_idx])
        if split_costs[first_best_idx] < max_cost_ratio * cost
        else None
    )


def sigma_clip_histogram(
    values: np.ndarray, weights: np.ndarray, k: float, max_passes: int
) -> tuple[int, int, float, float, float]:
    """Sigma-clip distinct weighted values. Return (retained weight, passes, mean, min, max)."""
    passes = 0
    while True:
        total_weight = int(weights.sum())
        mean = float(np.average(values, weights=weights))
        if len(values) == 1 or passes == max_passes:
            break
        threshold = (
            k * np.sqrt((weights * np.square(values - mean)).sum() / (total_weight - 1))
            + TOLERANCE
        )
        is_inlier = np.abs(values - mean) <= threshold
        if is_inlier.all():
            break
        values = values[is_inlier]
        weights = weights[is_inlier]
        passes = passes + 1
    return total_weight, passes, mean, float(values.min()), float(values.max())
