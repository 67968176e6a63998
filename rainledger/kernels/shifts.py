"""Change point detection for a rain gauge's monthly totals relative to neighbouring stations."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

SCHEMA = "station string, period string, amount bigint, segment int, shift string, factor double"

# Minimum overlapping months on each side of a change point for a neighbour to be used.
MIN_MONTHS = 12
# Detection thresholds in standard errors. Lower at a recorded station move, as only one month is tested.
SCORE_UNDOCUMENTED, SCORE_AT_MOVE = 3.0, 2.0
# Added to totals before taking logs, so that nearly dry months do not dominate.
OFFSET = 25


def _compute_consensus_scores(scores: np.ndarray) -> np.ndarray:
    """Return, per row, the score magnitude that a majority of valid neighbours (at least two) reach with one sign."""
    quorum_index = np.maximum(np.isfinite(scores).sum(axis=1) // 2, 1)[:, None]
    sorted_scores = (np.sort(-sign * scores, axis=1) for sign in (1, -1))
    return np.nan_to_num(
        np.fmax(
            *(-np.take_along_axis(s, quorum_index, axis=1)[:, 0] for s in sorted_scores)
        )
    )


def _find_change_points(
    log_ratios: np.ndarray, noise: np.ndarray, thresholds: np.ndarray, start: int = 0
) -> list[int]:
    """Run binary segmentation: split where the score most exceeds its threshold, then recurse on both sides."""
    if len(log_ratios) < 2 * MIN_MONTHS:
        return []
    cum_count = np.cumsum(np.isfinite(log_ratios), axis=0)
    cum_sum = np.nancumsum(log_ratios, axis=0)
    n_before, n_after = (
        np.where(n >= MIN_MONTHS, n, np.nan)
        for n in (cum_count, cum_count[-1] - cum_count)
    )
    scores = (
        ((cum_sum[-1] - cum_sum) / n_after - cum_sum / n_before)
        / noise
        / np.sqrt(1 / n_before + 1 / n_after)
    )
    excess = _compute_consensus_scores(scores[:-1]) - thresholds[1:]
    if excess.max() < 0:
        return []
    split = int(excess.argmax()) + 1
    left_points = _find_change_points(
        log_ratios[:split], noise, thresholds[:split], start
    )
    return [
        *left_points,
        start + split,
        *_find_change_points(
            log_ratios[split:], noise, thresholds[split:], start + split
        ),
    ]


def _compute_catch_ratios(
    amounts: np.ndarray, neighbour_amounts: np.ndarray
) -> pd.Series:
    """Return the station-to-neighbour rainfall ratios over overlapping months, or NaN if there are too few."""
    overlap = np.isfinite(neighbour_amounts)
    ratio = (amounts @ overlap + 1) / (np.nansum(neighbour_amounts, axis=0) + 1)
    return pd.Series(ratio).where(overlap.sum(axis=0) >= MIN_MONTHS)


def adjust_station(months: pd.DataFrame) -> pd.DataFrame:
    """Segment one station's monthly series and compute factors that adjust each segment to the latest one."""
    months = months.sort_values("period")
    amounts = months["amount"].to_numpy(float)
    moved = months["moved"].to_numpy()
    neighbour_amounts = np.array(months["others"].tolist(), dtype=float)
    log_ratios = np.log((amounts[:, None] + OFFSET) / (neighbour_amounts + OFFSET))
    # Estimate noise from month-to-month differences so that level shifts do not inflate it.
    noise = np.maximum(
        pd.DataFrame(log_ratios).diff().std().to_numpy() / np.sqrt(2), 0.01
    )
    change_points = _find_change_points(
        log_ratios, noise, np.where(moved, SCORE_AT_MOVE, SCORE_UNDOCUMENTED)
    )
    catch_ratios = [
        _compute_catch_ratios(amounts[a:b], neighbour_amounts[a:b])
        for a, b in pairwise([0, *change_points, len(amounts)])
    ]
    step_ratios = pd.DataFrame(
        later / earlier for earlier, later in pairwise(catch_ratios)
    )
    factors = np.cumprod([1.0, *step_ratios.median(axis=1).fillna(1)[::-1]])[::-1]
    segment = np.searchsorted(change_points, np.arange(len(amounts)), side="right")
    shift = np.full(len(amounts), None)
    shift[change_points] = np.where(
        moved[change_points], "recorded_move", "undocumented"
    )
    return months[["station", "period", "amount"]].assign(
        segment=segment + 1, shift=shift, factor=factors[segment]
    )
