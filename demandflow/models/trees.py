"""Gradient boosting of regression trees on the rows of one group, with NumPy.

Features are cut into quantile bins once. Each level of a tree then needs only the count and the sum
of the residuals per node and bin. Trees are complete: a node that gains nothing passes its rows on to the left.

A tree is one row of numbers: the feature and the threshold of every inner node, then the leaves.
"""

from __future__ import annotations

import numpy as np


def _routed(x: np.ndarray, node: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Send each row one level down: left up to the threshold, right above it."""
    value = x.ravel().take(feature[node] * x.shape[1] + np.arange(x.shape[1]))
    return 2 * node + (value > threshold[node])


def _splits(bins: np.ndarray, node: np.ndarray, residual: np.ndarray, nodes: int, n_bins: int, min_rows: int,
            allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature and bin of each node whose split lowers the squared error most."""
    found, first = [], node * n_bins
    for column in bins:
        at = first + column[:len(node)]
        counts = np.bincount(at, minlength=nodes * n_bins)
        sums = np.bincount(at, weights=residual, minlength=nodes * n_bins)
        found.append((counts.reshape(nodes, n_bins), sums.reshape(nodes, n_bins)))
    n, s = (np.cumsum(np.stack(part, axis=1), axis=2, dtype=float) for part in zip(*found, strict=True))
    all_n, all_s = n[:, :, -1:], s[:, :, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s ** 2 / n + (all_s - s) ** 2 / (all_n - n) - all_s ** 2 / all_n
    gain = np.where((n >= min_rows) & (all_n - n >= min_rows) & allowed[:, :, None], gain, 0.0).reshape(nodes, -1)
    best = gain.argmax(axis=1)
    useful = gain[np.arange(nodes), best] > 1e-9
    return np.where(useful, best // n_bins, 0), np.where(useful, best % n_bins, n_bins)


def grow(x: np.ndarray, y: np.ndarray, held_back: np.ndarray, most: int, *, depth: int, step_size: float, tolerance: float,
         n_bins: int, min_rows: int, subset: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Boost up to ``most`` trees on ``x`` (a row per feature); returns them and the fitted values.

    Rows held back are not learned from. With any, growth ends at the tree that improves their squared error by less
    than ``tolerance`` of it. Each split chooses among a random ``subset`` of the features.
    """
    rng = np.random.default_rng(seed)
    order = np.argsort(held_back, kind="stable")
    x, y, learned = x[:, order], y[order], int((~held_back).sum())
    # Halfway between values, so that a forecast near 0 counts as the closed day it stands for.
    values = [np.unique(np.quantile(c[:learned], np.linspace(0, 1, n_bins), method="nearest")) for c in x]
    edges = [(v[1:] + v[:-1]) / 2 for v in values]
    # The smallest type that holds a bin keeps all of them near the processor.
    bins = np.array([np.searchsorted(e, c) for e, c in zip(edges, x, strict=True)], np.min_scalar_type(n_bins))
    limits = np.array([np.pad(e, (0, n_bins + 1 - len(e)), constant_values=np.inf) for e in edges])
    chosen = max(1, int(np.ceil(subset * len(x))))
    fitted, trees, lowest = np.zeros(len(y)), [], np.inf
    for _ in range(most):
        residual, node, inner = (y - fitted)[:learned], np.zeros(len(y), dtype=np.intp), []
        for level in range(depth):
            allowed = rng.random((2 ** level, len(x))).argsort(axis=1) < chosen
            feature, cut = _splits(bins, node[:learned], residual, 2 ** level, n_bins, min_rows, allowed)
            inner.append((feature, limits[feature, cut]))
            node = _routed(bins, node, feature, cut)
        counts = np.bincount(node[:learned], minlength=2 ** depth)
        leaves = np.bincount(node[:learned], weights=residual, minlength=2 ** depth) / np.maximum(counts, 1)
        leaves *= 2 * step_size if trees else 1.0  # the first tree sets the level, the others follow the squared error's slope
        better = fitted + leaves[node]
        if learned < len(y):
            error = float(np.mean((y - better)[learned:] ** 2))
            if lowest - error < tolerance * max(error, 0.01):
                break
            lowest = error
        fitted = better
        trees.append(np.concatenate([*[f for f, _ in inner], *[t for _, t in inner], leaves]))
    back = np.empty(len(y))
    back[order] = fitted
    return np.array(trees), back


def predict(trees: np.ndarray, x: np.ndarray, depth: int) -> np.ndarray:
    """The sum of all trees for every column of ``x``."""
    inner, total = 2 ** depth - 1, np.zeros(x.shape[1])
    for tree in trees.reshape(-1, 2 * inner + 2 ** depth):
        feature, threshold, leaves = tree[:inner].astype(np.intp), tree[inner:2 * inner], tree[2 * inner:]
        node = np.zeros(x.shape[1], dtype=np.intp)
        for level in range(depth):
            here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            node = _routed(x, node, feature[here], threshold[here])
        total += leaves[node]
    return total
