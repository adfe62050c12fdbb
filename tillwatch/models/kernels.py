"""Per-series recurrences that SQL can't express, vectorised over a batch of series.

Each kernel takes an Arrow array with one list of structs per series, and returns one struct per
series. Spark groups and shuffles the series; callers must ensure that each list is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _flatten_series(series: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """Return the list lengths and start offsets, followed by one flattened array per field."""
    lengths = series.value_lengths().to_numpy().astype(np.int64)
    points = series.flatten()
    values = (points.field(name).to_numpy().astype(np.float64) for name in fields)
    return lengths, np.cumsum(lengths) - lengths, *values


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def best_smoothing(
    series: pa.ListArray, weights: list[float], tolerance: float
) -> pa.StructArray:
    """Exponentially smooth ``used`` and select the first weight that minimises one-step squared error."""
    lengths, starts, usage = _flatten_series(series, "used")
    alphas = np.array(weights)
    smoothed = np.repeat(usage[starts, None], len(alphas), axis=1)
    errors = np.zeros_like(smoothed)
    active = np.arange(len(lengths))
    for step in range(1, lengths.max(initial=0)):
        active = active[lengths[active] > step]
        actual = usage[starts[active] + step, None]
        estimate = smoothed[active]
        errors[active] += (actual - estimate) ** 2
        smoothed[active] = alphas * actual + (1 - alphas) * estimate
    within_tolerance = (
        errors <= errors.min(axis=1, keepdims=True) * (1 + tolerance) + tolerance
    )
    best = np.arange(len(lengths)), within_tolerance.argmax(axis=1)
    return _to_struct_array(
        alpha=alphas[best[1]], smoothed_rate=smoothed[best], squared_error=errors[best]
    )


def clip_until_stable(
    series: pa.ListArray, min_deviation: float, deviations: float, tolerance: float
) -> pa.StructArray:
    """Sigma-clip high outliers from histograms of drops (``size``, ``copies``) until convergence."""
    lengths, _, sizes, counts = _flatten_series(series, "size", "copies")
    n_series = len(lengths)
    series_ids = np.repeat(np.arange(n_series), lengths)
    n_drops = np.bincount(series_ids, counts, n_series)
    n_inliers = np.zeros(n_series)
    mean = np.zeros(n_series)
    max_drop = np.zeros(n_series)
    iterations = np.zeros(n_series, np.int32)
    while len(series_ids):
        n_remaining = np.bincount(series_ids, counts, n_series)
        is_active = n_remaining > 0
        n_inliers[is_active] = n_remaining[is_active]
        np.divide(
            np.bincount(series_ids, counts * sizes, n_series),
            n_remaining,
            out=mean,
            where=is_active,
        )
        residuals = sizes - mean[series_ids]
        sum_squares = np.bincount(series_ids, counts * residuals**2, n_series)
        stddev = np.sqrt(sum_squares / np.maximum(n_remaining - 1, 1))[series_ids]
        is_outlier = (stddev - min_deviation > tolerance) & (
            residuals - deviations * stddev > tolerance
        )
        has_outliers = np.bincount(series_ids[is_outlier], minlength=n_series) > 0
        iterations += has_outliers
        is_converged = ~has_outliers[series_ids]
        np.maximum.at(max_drop, series_ids[is_converged], sizes[is_converged])
        is_pending = ~is_converged & ~is_outlier
        series_ids = series_ids[is_pending]
        sizes = sizes[is_pending]
        counts = counts[is_pending]
    return _to_struct_array(
        drops=n_drops.astype(np.int64),
        kept=n_inliers.astype(np.int64),
        rounds=iterations,
        mean_drop=mean,
        max_drop=max_drop,
    )


def _slopes_by_lag(x: np.ndarray, y: np.ndarray) -> Iterator[np.ndarray]:
    for lag in range(1, x.shape[-1]):
        yield (y[..., lag:] - y[..., :-lag]) / (x[..., lag:] - x[..., :-lag])


def _quickselect_slope(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    """Quickselect the pairwise slope at zero-based ``rank``, using memory linear in the series length."""
    low, high = -np.inf, np.inf
    while True:
        candidates = (
            slopes[(low < slopes) & (slopes < high)] for slopes in _slopes_by_lag(x, y)
        )
        pivots = sorted(
            slopes[len(slopes) // 2] for slopes in candidates if len(slopes)
        )
        pivot = pivots[len(pivots) // 2]
        n_below = n_at_or_below = 0
        for slopes in _slopes_by_lag(x, y):
            n_below += (slopes < pivot).sum()
            n_at_or_below += (slopes <= pivot).sum()
        if n_below <= rank < n_at_or_below:
            return pivot
        low, high = (low, pivot) if rank < n_below else (pivot, high)


def median_slope(series: pa.ListArray, in_memory: int) -> pa.StructArray:
    """Compute the Theil-Sen slope of ``y`` on increasing ``x``, or null for a single point.

    Series of equal length are batched together, with at most ``in_memory`` slopes held at a time.
    """
    lengths, starts, x, y = _flatten_series(series, "x", "y")
    medians = np.zeros(len(lengths))
    for length in np.unique(lengths[lengths > 1]):
        series_ids = np.flatnonzero(lengths == length)
        n_pairs = length * (length - 1) // 2
        batch_size = max(1, in_memory // n_pairs)
        for batch in np.split(
            series_ids, range(batch_size, len(series_ids), batch_size)
        ):
            point_indices = starts[batch, None] + np.arange(length)
            xs, ys = x[point_indices], y[point_indices]
            if n_pairs <= in_memory:
                medians[batch] = np.median(np.hstack([*_slopes_by_lag(xs, ys)]), axis=1)
            else:
                median_ranks = {(n_pairs - 1) // 2, n_pairs // 2}
                medians[batch] = np.mean(
                    [_quickselect_slope(xs, ys, rank) for rank in median_ranks]
                )
    return _to_struct_array(median_slope=pa.array(medians, mask=lengths < 2))
