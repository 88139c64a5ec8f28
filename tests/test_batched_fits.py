"""Series fitted side by side: each gets what it would get alone, and the work spreads over all cores."""

import numpy as np
import pytest

from builders import panel_df, series_rows
from demandflow.models import additive, sarima
from demandflow.models.batched import History


def _history(days, seed, k=0):
    """Made-up weekly demand with noise, and random flags."""
    rng = np.random.default_rng(seed)
    x, ahead = rng.integers(0, 2, (days, k)).astype(float), np.zeros((14, k))
    y = 100 + 20 * (np.arange(days) % 7) + rng.normal(0, 5, days).cumsum() / 5 + x.sum(axis=1) * 30
    return History(np.arange(days, dtype="int32"), y, x, ahead)


@pytest.mark.parametrize("k", [0, 2])
@pytest.mark.parametrize("fit", [sarima.fit_forecast, additive.fit_forecast], ids=["sarima", "prophet"])
def test_a_series_is_fitted_alike_alone_and_beside_others(fit, k):
    some = [_history(days, i, k) for i, days in enumerate([60, 400, 150, 151])]
    together = fit(some, 14)
    for i, one in enumerate(some):
        for both, alone in zip(together, fit([one], 14), strict=True):
            assert np.allclose(both[i], alone[0], rtol=1e-5)


def test_a_small_history_is_fitted_on_all_cores(spark):
    rows = [r for store in range(40) for r in series_rows(store, "2024-01-01", [100 + store + i % 7 for i in range(40)])]
    panel = panel_df(spark, rows).select("store", "ds", "y")
    found = additive.AdditiveModel().forecast(panel, ["store"], 3)
    assert found.count() == 120
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("lag", [1, 7])
def test_residuals_of_many_series_follow_the_plain_recursion(lag):
    rng = np.random.default_rng(lag)
    z, coefs = rng.normal(size=(100, 5)), rng.uniform(-0.6, 0.6, (5, 2))
    plain = z.copy()
    for day in range(lag, len(z)):
        plain[day] -= coefs[:, 0] * plain[day - lag]
        if day >= 2 * lag:
            plain[day] -= coefs[:, 1] * plain[day - 2 * lag]
    sarima._divide(z, coefs, lag)
    assert np.allclose(z, plain)
