"""Fit a multiplicative model (row factor times column factor) to the margins of a table with missing cells.

Uses Newton's method on the log column factors, with each row rescaled to its observed sum at every
iteration. Iterative proportional fitting would converge slowly where records overlap only in a long
chain. The Newton equations are sums over rows, so each partition can compute a partial aggregate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd

TOLERANCE = 1e-12
MAX_ITERATIONS = 200

Frames = Iterator[pd.DataFrame]
# Maps each state code to its log factors, indexed by period.
LogFactorsByState = dict[str, pd.Series]


def _compute_fitted_amounts(amounts: np.ndarray, logs: np.ndarray) -> np.ndarray:
    weights = (amounts > 0) * np.exp(logs)
    return weights * (amounts.sum(axis=1) / weights.sum(axis=1))[:, None]


def _build_equations(amounts: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Stack the observed column sums, the fitted column sums and the column coupling matrix."""
    fitted = _compute_fitted_amounts(amounts, logs)
    coupling = (fitted / amounts.sum(axis=1, keepdims=True)).T @ fitted
    return np.vstack([amounts.sum(axis=0), fitted.sum(axis=0), coupling])


def _compute_update_step(equations: np.ndarray) -> np.ndarray | None:
    """Return the damped Newton step for the log factors, or None if the fit has converged."""
    observed = equations[0]
    fitted = equations[1]
    coupling = equations[2:]
    if np.all(np.abs(observed - fitted) <= TOLERANCE * observed):
        return None
    # The factors are only identifiable up to a constant; regularizing the diagonal makes the solution unique.
    step = np.linalg.solve(
        np.diag(fitted * (1 + 1e-11) + (observed == 0)) - coupling, observed - fitted
    )
    # Damping by the step's range (max - min) guarantees that every iteration improves the fit.
    step_range = max(np.ptp(step), 1e-30)
    return step * np.log1p(step_range) / step_range


def _iter_state_blocks(
    batches: Frames, logs: LogFactorsByState
) -> Iterator[tuple[str, pd.DataFrame, np.ndarray, tuple]]:
    """Split each batch by state and yield (state, rows, station-by-period amount matrix, observed cell indices)."""
    for batch in batches:
        for state, block in batch.groupby("state_code"):
            row_indices = np.repeat(np.arange(len(block)), block["period"].map(len))
            cell_indices = row_indices, logs[state].index.get_indexer(
                np.concatenate(block["period"].to_list())
            )
            amounts = np.zeros((len(block), len(logs[state])))
            amounts[cell_indices] = np.concatenate(block["amount"].to_list())
            yield state, block, amounts, cell_indices


def station_equations(batches: Frames, logs: LogFactorsByState) -> Frames:
    """Sum the Newton equations of this partition's stations by state."""
    sums = defaultdict(float)
    for state, _, amounts, _ in _iter_state_blocks(batches, logs):
        sums[state] += _build_equations(amounts, logs[state].to_numpy())
    for state, equations in sums.items():
        yield pd.DataFrame({"state_code": [state], "equations": [equations.tobytes()]})


def state_steps(batches: Frames, logs: LogFactorsByState) -> Frames:
    """Merge the partial equations incrementally and yield an update step for each unconverged state."""
    sums = defaultdict(float)
    for batch in batches:
        for state, equations in zip(batch["state_code"], batch["equations"]):
            sums[state] += np.frombuffer(equations).reshape(-1, len(logs[state]))
    for state, equations in sums.items():
        if (step := _compute_update_step(equations)) is not None:
            yield pd.DataFrame({"state_code": [state], "step": [step]})


def fit_stations(batches: Frames, logs: LogFactorsByState) -> Frames:
    """Add an ``expected_amount`` array with the fitted value for each of a station's months."""
    for state, block, amounts, cell_indices in _iter_state_blocks(batches, logs):
        expected = _compute_fitted_amounts(amounts, logs[state].to_numpy())[
            cell_indices
        ]
        per_station = np.split(
            expected, block["period"].map(len).cumsum().to_numpy()[:-1]
        )
        yield block.assign(expected_amount=pd.Series(per_station, block.index, object))
