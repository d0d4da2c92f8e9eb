"""Small gradient-boosted trees, fitted on a bounded sample of numeric rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Split(NamedTuple):
    """Rows with feature <= threshold go to ``low``, the others to ``high``; leaves are floats."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _grow(binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray, depth: int, least: int) -> Split | float:
    leaf = float(slope.sum() / (curve.sum() + 1.0))
    if not depth or len(slope) < 2 * least:
        return leaf
    best, found = 1e-6, None
    for feature, cuts in enumerate(edges):
        if not len(cuts):
            continue
        sums = [np.cumsum(np.bincount(binned[:, feature], w, len(cuts) + 1)) for w in (slope, curve, None)]
        (g, h, n) = (s[:-1] for s in sums)
        gain = g**2 / (h + 1) + (sums[0][-1] - g) ** 2 / (sums[1][-1] - h + 1) - sums[0][-1] ** 2 / (sums[1][-1] + 1)
        gain[(n < least) | (len(slope) - n < least)] = 0
        at = int(np.argmax(gain))
        if gain[at] > best:
            best, found = gain[at], (feature, at)
    if found is None:
        return leaf
    feature, at = found
    low = binned[:, feature] <= at
    grown = [_grow(binned[side], edges, slope[side], curve[side], depth - 1, least) for side in (low, ~low)]
    return Split(feature, float(edges[feature][at]), *grown)


def leaf_values(tree: Split | float, rows: np.ndarray) -> np.ndarray:
    """The leaf each row falls into."""
    if not isinstance(tree, Split):
        return np.full(len(rows), tree)
    return np.where(rows[:, tree.feature] <= tree.threshold, leaf_values(tree.low, rows), leaf_values(tree.high, rows))


def boost(rows: np.ndarray, marks: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, least: int = 5) -> tuple[float, list[Split | float]]:
    """Fit 0/1 marks by logistic boosting; returns the starting log odds and the trees, already scaled by ``rate``."""
    start = float(np.log((marks.sum() + 0.5) / (len(marks) - marks.sum() + 0.5)))
    grown: list[Split | float] = []
    if not len(rows) or marks.min() == marks.max():
        return start, grown
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cuts, column, side="left") for cuts, column in zip(edges, rows.T, strict=True)], axis=1)
    total = np.full(len(rows), start)
    for _ in range(trees):
        guess = sigmoid(total)
        tree = _scaled(_grow(binned, edges, marks - guess, guess * (1 - guess), depth, least), rate)
        grown.append(tree)
        total += leaf_values(tree, rows)
    return start, grown


def _scaled(tree: Split | float, rate: float) -> Split | float:
    if isinstance(tree, Split):
        return tree._replace(low=_scaled(tree.low, rate), high=_scaled(tree.high, rate))
    return tree * rate


def log_odds(model: tuple[float, list[Split | float]], rows: np.ndarray) -> np.ndarray:
    """The boosted log odds of each row."""
    start, trees = model
    return start + sum((leaf_values(tree, rows) for tree in trees), np.zeros(len(rows)))
