"""Gradient-boosted trees for yes-or-no questions, in numpy.

All trees' nodes lie in flat arrays, so any number of rows moves down all trees together, one array
operation per level. The score can be held to rise or to fall with chosen features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Node n sends rows with ``feature <= limit`` to ``child[n]`` and the rest to the next node; a leaf is its own child."""

    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row of features."""
        node, rows = np.tile(self.roots, (len(features), 1)), np.arange(len(features))[:, None]
        for _ in range(self.depth):
            node = self.child[node] + (features[rows, self.feature[node]] > self.limit[node])
        return 1 / (1 + np.exp(-self.value[node].sum(1)))


def fit_trees(features: np.ndarray, answers: np.ndarray, directions: np.ndarray, many: int = 60, depth: int = 3,
              rate: float = 0.2, ranges: int = 64, weight: float = 1.0) -> Trees:
    """Fit trees to answers of 0 and 1.

    ``directions`` holds 1 for features with which the score may only rise, -1 for those with which it may
    only fall, else 0. Splits fall between at most ``ranges`` ranges of about equally many rows; ``weight``
    draws the values of small leaves to 0.
    """
    limits = [np.unique(np.quantile(column, np.arange(1, ranges) / ranges, method="lower")) for column in features.T]
    binned = np.stack([np.searchsorted(limit, column) for limit, column in zip(limits, features.T, strict=True)], 1)
    nodes: list[list[float]] = []
    roots, total = [], np.zeros(len(answers))

    def best_split(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, low: float, high: float):
        """``(gain, feature, range, left value, right value)`` of the best split that the directions allow."""
        found, all_slope, all_bend = (1e-6, -1, 0, 0.0, 0.0), slope[rows].sum(), bend[rows].sum()
        gain = lambda g, h, v: -(2 * g * v + (h + weight) * v * v)
        whole = gain(all_slope, all_bend, np.clip(-all_slope / (all_bend + weight), low, high))
        for f, limit in enumerate(limits):
            g, h = (np.bincount(binned[rows, f], part[rows], len(limit) + 1).cumsum()[:-1] for part in (slope, bend))
            left, right = (np.clip(-a / (b + weight), low, high) for a, b in ((g, h), (all_slope - g, all_bend - h)))
            gains = gain(g, h, left) + gain(all_slope - g, all_bend - h, right) - whole
            gains[(h < 1e-3) | (all_bend - h < 1e-3) | (directions[f] * (right - left) < 0)] = 0
            k = int(gains.argmax()) if len(gains) else 0
            if len(gains) and gains[k] > found[0]:
                found = (gains[k], f, k, left[k], right[k])
        return found

    def grow(at: int, rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, low: float, high: float, value: float, level: int) -> None:
        _, f, k, left, right = best_split(rows, slope, bend, low, high) if level else (0, -1, 0, 0.0, 0.0)
        if f < 0:
            nodes[at] = [0, np.inf, at, rate * value]
            total[rows] += rate * value
            return
        child, middle, over = len(nodes), (left + right) / 2, binned[rows, f] > k
        nodes[at] = [f, limits[f][k], child, 0]
        nodes.extend([[], []])
        # Everything below one side stays on its side of the middle value, whatever it is split by.
        ends = {0: [(low, high)] * 2, 1: [(low, middle), (middle, high)], -1: [(middle, high), (low, middle)]}[int(directions[f])]
        for side, (part, value) in enumerate(((rows[~over], left), (rows[over], right))):
            grow(child + side, part, slope, bend, *ends[side], value, level - 1)

    for _ in range(many):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = chance - answers, chance * (1 - chance)
        roots.append(len(nodes))
        nodes.append([])
        start = -slope.sum() / (bend.sum() + weight)
        grow(roots[-1], np.arange(len(answers)), slope, bend, -np.inf, np.inf, start, depth)
    feature, limit, child, value = zip(*nodes, strict=True)
    return Trees(np.array(feature, np.int64), np.array(limit), np.array(child, np.int64), np.array(value), np.array(roots), depth)
