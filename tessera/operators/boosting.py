"""Boosted trees for the many small fits of a tournament.

A fit of a few hundred rounds as a distributed job pays for several short jobs a round.
A tournament has 60 independent fits a sector, so here each is one task: Spark deals the
training rows of a split to a task, which boosts shallow trees on binned features. Loss,
first tree and learning rate follow MLlib's boosted trees, so that a number of rounds
found here suits a distributed fit as well.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Complete binary trees, a row each: per inner node the feature and the bound above
    which a row goes right; per leaf what it adds to the margin."""
    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray


def _leaves(trees: Trees, t: int, x: np.ndarray) -> np.ndarray:
    """The leaf of every row of ``x``, which is read by columns."""
    node, inner = np.zeros(len(x), int), trees.feature.shape[1]
    for level in range((inner + 1).bit_length() - 1):
        here = slice(2**level - 1, 2**(level + 1) - 1)
        node = _step(node, [x[:, f] > b for f, b in zip(trees.feature[t, here], trees.bound[t, here], strict=True)])
    return node


def _step(node: np.ndarray, right: list[np.ndarray]) -> np.ndarray:
    """The next level's node of every row, where ``right[k]`` sends a row of node k right."""
    went = right[0]
    for k in range(1, len(right)):
        went = np.where(node == k, right[k], went)
    return 2 * node + went


def probability(trees: Trees, x: np.ndarray) -> np.ndarray:
    margin, x = np.zeros(len(x)), np.asfortranarray(x)
    for t in range(len(trees.feature)):
        margin += trees.value[t, _leaves(trees, t, x)]
    return 1 / (1 + np.exp(-2 * margin))


def _sums(columns: list[np.ndarray], node: np.ndarray | None, nodes: int, values: np.ndarray) -> np.ndarray:
    """Running sums of ``values`` by node, column and bin."""
    cells = [np.bincount(c if node is None else node + c, values, nodes * BINS).reshape(nodes, BINS) for c in columns]
    return np.stack(cells, axis=1).cumsum(axis=2)


def _grow(columns: list[np.ndarray], target: np.ndarray, weight: np.ndarray, weights: np.ndarray,
          depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(features, bins, leaf values, leaf of every row) of the tree that best fits ``target``.
    ``weights`` are the sums of ``weight`` over all rows, the same for every tree."""
    feature, cut, node = np.zeros(2**depth - 1, int), np.full(2**depth - 1, BINS), np.zeros(len(target), int)
    pull = weight * target
    for level in range(depth):
        nodes = 2**level
        at = node * BINS if level else None
        total = _sums(columns, at, nodes, pull)
        mass = _sums(columns, at, nodes, weight) if level else weights
        all_total, all_mass = total[:, :, -1:], mass[:, :, -1:]
        right = all_mass - mass
        fits = (mass > 0) & (right > 1e-9)
        gain = np.where(fits, total**2 / np.where(fits, mass, 1) + (all_total - total)**2 / np.where(fits, right, 1) - all_total**2 / np.maximum(all_mass, 1e-300), 0)
        best = gain.reshape(nodes, -1).argmax(axis=1)
        found = gain.reshape(nodes, -1).max(axis=1) > 1e-12
        here = nodes - 1 + np.arange(nodes)
        feature[here], cut[here] = np.where(found, best // BINS, 0), np.where(found, best % BINS, BINS)
        node = _step(node, [columns[f] > c for f, c in zip(feature[here], cut[here], strict=True)])
    total, mass = (np.bincount(node, v, 2**depth) for v in (pull, weight))
    return feature, cut, np.divide(total, mass, out=np.zeros(2**depth), where=mass > 0), node


def boost(x: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int, rate: float, rounds: int,
          watched: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None, patience: int = 25) -> tuple[Trees, int]:
    """Trees for 0/1 labels and the best number of rounds. With ``watched`` rows (x, label,
    weight), boosting stops after ``patience`` rounds without a lower loss on them."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    columns = [np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)]
    weights = _sums(columns, None, 1, weight)
    above = np.full((x.shape[1], BINS + 1), np.inf)
    for row, e in zip(above, edges, strict=True):
        row[:len(e)] = e
    y, margin = 2.0 * label - 1, np.zeros(len(x))
    trees = Trees(np.zeros((rounds, 2**depth - 1), int), np.zeros((rounds, 2**depth - 1)), np.zeros((rounds, 2**depth)))
    if watched is not None:
        seen, seen_y, seen_weight = np.asfortranarray(watched[0]), 2.0 * watched[1] - 1, watched[2]
        seen_margin, least = np.zeros(len(seen)), np.inf
    best = rounds
    for t in range(rounds):
        target = y if t == 0 else 4 * y / (1 + np.exp(2 * y * margin))
        feature, cut, value, leaf = _grow(columns, target, weight, weights, depth)
        value *= 1 if t == 0 else rate
        trees.feature[t], trees.bound[t], trees.value[t] = feature, above[feature, cut], value
        margin += value[leaf]
        if watched is not None:
            seen_margin += value[_leaves(trees, t, seen)]
            loss = np.average(np.logaddexp(0, -2 * seen_y * seen_margin), weights=seen_weight)
            if loss < least:
                best, least = t + 1, loss
            elif t + 1 - best >= patience:
                break
    return Trees(*(part[:best] for part in trees)), best


def boost_with_patience(x: np.ndarray, label: np.ndarray, weight: np.ndarray, date: np.ndarray, label_end: np.ndarray, depth: int,
                        rate: float, rounds: int = 300, patience: int = 25, later: float = 0.2) -> tuple[Trees, int]:
    """Find the number of rounds on the last ``later`` of the dates, with trees fitted to
    rows whose labels end before them, then fit all rows with it."""
    dates = np.unique(date)
    first = dates[min(len(dates) - 1, int(len(dates) * (1 - later)))] if len(dates) else 0
    early, late = label_end < first, date >= first
    best = patience
    if early.any() and late.any():
        _, best = boost(x[early], label[early], weight[early], depth, rate, rounds, (x[late], label[late], weight[late]), patience)
    return boost(x, label, weight, depth, rate, best)


def best_parameters(x: np.ndarray, label: np.ndarray, weight: np.ndarray, date: np.ndarray, label_end: np.ndarray, grid: list[tuple[int, float]],
                    rounds: int, later: float = 0.2) -> tuple[int, float]:
    """The (depth, rate) of ``grid`` with the least loss on the last ``later`` of the dates,
    with trees fitted to rows whose labels end before them; the first if there are none."""
    dates = np.unique(date)
    first = dates[int(len(dates) * (1 - later))]
    early, late = label_end < first, date >= first
    if not early.any():
        return grid[0]

    def loss(depth: int, rate: float) -> float:
        trees, _ = boost(x[early], label[early], weight[early], depth, rate, rounds)
        right = np.where(label[late] == 1, p := probability(trees, x[late]), 1 - p)
        return np.average(-np.log(np.maximum(right, 1e-15)), weights=weight[late])

    return min(grid, key=lambda parameters: loss(*parameters))
