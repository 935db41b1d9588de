"""Statistics that a report needs once its data are a small table: tests, drivers and groups.

Spark reduces the respondents to counts and sums; what is left here has one row
per scale point, pair or pattern of answers, whatever the number of respondents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np


def chi_square_tail(x: float, df: int) -> float:
    """The probability that a chi-square variable with ``df`` degrees of freedom is at least ``x``."""
    half = x / 2
    if half <= 0:
        return 1.0
    # The tail of a whole number of degrees is a finite sum of Poisson-like terms.
    odd = df % 2
    terms = (math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in (i + odd / 2 for i in range(df // 2)))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))


def explained(correlations: np.ndarray, outcome: np.ndarray) -> float:
    """R2 of the least-squares fit on drivers with these correlations among themselves and with the outcome."""
    return float(outcome @ np.linalg.pinv(correlations, rcond=1e-10, hermitian=True) @ outcome) if len(outcome) else 0.0


def driver_importance(covariances: np.ndarray) -> tuple[list[float | None], list[float | None], list[float | None]]:
    """Correlation, slope and importance (Shapley value of R2) of each driver of an outcome.

    ``covariances`` has the outcome first. A value that isn't defined is None:
    the correlation of a constant column, the slopes of a fit that isn't unique,
    and everything for a constant outcome but the slopes.
    """
    n = len(covariances) - 1
    spread = np.sqrt(np.diag(covariances))
    scale = np.where(spread > 0, spread, 1.0)
    scaled = covariances / np.outer(scale, scale)
    among, outcome = scaled[1:, 1:], scaled[1:, 0]
    slopes = [None] * n
    if np.linalg.matrix_rank(among, tol=1e-10, hermitian=True) == n:
        slopes = (np.linalg.solve(among, outcome) * scale[0] / scale[1:]).tolist()
    if not spread[0]:
        return [None] * n, slopes, [None] * n
    sets = [s for size in range(n + 1) for s in itertools.combinations(range(n), size)]
    r2 = {s: explained(among[np.ix_(s, s)], outcome[list(s)]) for s in sets}
    importance = [math.fsum((r2[tuple(sorted((*s, i)))] - r2[s]) * math.factorial(len(s)) * math.factorial(n - len(s) - 1) for s in sets if i not in s)
                  / math.factorial(n) for i in range(n)]
    return [float(r) if s else None for r, s in zip(outcome, spread[1:])], slopes, importance


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((points - c) ** 2).sum(1) for c in centres], 1)


def segments(points: np.ndarray, weights: Sequence[int], k: int, starts: int = 10, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The best of several k-means partitions of weighted, distinct points: each point's group, and the centres.

    Every group has points, each centre is the mean of its group, and no point is
    nearer to another centre. Up to ``k`` points are a group each.
    """
    if len(points) <= k:
        return np.arange(len(points)), points
    rng, weights = np.random.default_rng(seed), np.asarray(weights, float)
    best = None
    for _ in range(starts):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:  # far points are likelier to begin a group
            far = weights * _squares(points, centres).min(1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        group = None
        while group is None or (new != group).any():
            group = _squares(points, centres).argmin(1) if group is None else new
            sizes = np.bincount(group, weights, k)
            if not sizes.all():
                break
            centres = np.stack([np.bincount(group, weights * column, k) for column in points.T], 1) / sizes[:, None]
            new = _squares(points, centres).argmin(1)
        else:
            total = float(weights @ _squares(points, centres)[np.arange(len(points)), group])
            if best is None or total < best[0]:
                best = total, group, centres
    if best is None:
        raise ValueError("no partition with a point in every group was found")
    return best[1:]
