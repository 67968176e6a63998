"""Vectorized solver for batches of small ordinary-kriging systems."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Values per point: x, y and z offsets from the target in km, mean amount, and gauge count.
POINT_WIDTH = 5
_MAX_MATRIX_CELLS = 2**22


def _solve_kriging_systems(
    points: np.ndarray, nugget: float, sill: float, range_km: float
) -> np.ndarray:
    """Solve equal-sized systems, returning each one's estimate, variance per unit of rain, and mean amount."""
    coords = points[..., :3]
    amount = points[..., 3]
    gauge_counts = points[..., 4]
    distances = np.linalg.norm(coords[:, :, None] - coords[:, None, :], axis=-1)
    point_cov = (
        sill * np.exp(-distances / range_km)
        + np.eye(points.shape[1]) * nugget / gauge_counts[:, None]
    )
    target_cov = sill * np.exp(-np.linalg.norm(coords, axis=-1) / range_km)
    solution = np.linalg.solve(
        point_cov, np.stack([target_cov, np.ones_like(target_cov)], axis=-1)
    )
    simple_weights = solution[..., 0]
    constraint_weights = solution[..., 1]
    lagrange_multiplier = (1 - simple_weights.sum(axis=1)) / constraint_weights.sum(
        axis=1
    )
    weights = simple_weights + lagrange_multiplier[:, None] * constraint_weights
    variance = nugget + sill - (weights * target_cov).sum(axis=1) + lagrange_multiplier
    return np.stack(
        [(weights * amount).sum(axis=1), variance, amount.mean(axis=1)], axis=1
    )


def krige(targets: pa.Array, nugget: float, sill: float, range_km: float) -> pa.Array:
    """Estimate ``amount`` and ``standard_error`` for each target from its flattened list of points."""
    points = targets.flatten().to_numpy().reshape(-1, POINT_WIDTH)
    sizes = targets.value_lengths().to_numpy() // POINT_WIDTH
    offsets = np.cumsum(sizes) - sizes
    results = np.empty((len(sizes), 3))
    for size in np.unique(sizes).tolist():
        same_size_rows = np.flatnonzero(sizes == size)
        for rows in np.array_split(
            same_size_rows, len(same_size_rows) * size * size // _MAX_MATRIX_CELLS + 1
        ):
            results[rows] = _solve_kriging_systems(
                points[offsets[rows, None] + np.arange(size)], nugget, sill, range_km
            )
    amount, variance, mean = np.maximum(results, 0).T
    return pa.StructArray.from_arrays(
        [amount, np.sqrt(variance * (mean + 1))], ["amount", "standard_error"]
    )
