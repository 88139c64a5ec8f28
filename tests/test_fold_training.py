"""Boosted trees train on every row that a fold admits, whatever other stores do."""

import numpy as np
import pytest
from demandflow.models.trees import grow, predict


class Recorded(Exception):
    pass


def test_thresholds_lie_between_values():
    x, y = np.array([[0.0] * 50 + [1.0] * 50]), np.array([0.0] * 50 + [1.0] * 50)
    trees, _ = grow(x, y, np.zeros(100, bool), 1, depth=2, step_size=0.1, tolerance=0.003, n_bins=32, min_rows=20, subset=1.0, seed=1)
    assert predict(trees, np.array([[0.1, 0.9]]), 2).tolist() == [0.0, 1.0]
