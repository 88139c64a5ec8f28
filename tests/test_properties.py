"""Seasonal-naive forecasts and backtests on random series against a plain-Python brute force."""

import datetime as dt
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import panel_df
from demandflow.models.naive import SeasonalNaive
from demandflow.operators import backtest

START = dt.date(2024, 1, 1)


def brute_forecast(values, season, horizon, z=1.96):
    tail = values[-min(len(values), season):]
    padded = tail + [tail[-1]] * (season - len(tail))
    diffs = [values[i] - values[i - season] for i in range(season, len(values))]
    s = statistics.stdev(diffs) if len(diffs) >= 2 else 0.0
    out = []
    for h in range(1, horizon + 1):
        y = padded[(len(tail) + h - 1) % season]
        out.append((h, y, max(y - z * s, 0.0), y + z * s))
    return out


series_values = st.lists(st.integers(min_value=0, max_value=500).map(float), min_size=2, max_size=40)


@settings(max_examples=8, deadline=None)
@given(a=series_values, b=series_values, season=st.sampled_from([1, 3, 7]))
def test_forecast_matches_brute_force(spark, a, b, season):
    rows = [(1, START + dt.timedelta(days=i), v, 0.0, 0.0, 0.0) for i, v in enumerate(a)]
    rows += [(2, START + dt.timedelta(days=i), v, 0.0, 0.0, 0.0) for i, v in enumerate(b)]
    fc = SeasonalNaive(season=season).forecast(panel_df(spark, rows), ["store"], 10)
    got = {(r.store, r.step): (r.yhat, r.yhat_lower, r.yhat_upper) for r in fc.collect()}
    for store, values in ((1, a), (2, b)):
        for h, y, lo, hi in brute_forecast(values, season, 10):
            gy, glo, ghi = got[(store, h)]
            assert gy == y and abs(glo - lo) < 1e-6 and abs(ghi - hi) < 1e-6


@settings(max_examples=5, deadline=None)
@given(values=st.lists(st.integers(min_value=0, max_value=100).map(float), min_size=30, max_size=60))
def test_backtest_matches_brute_force(spark, values):
    folds, horizon = 2, 7
    rows = [(1, START + dt.timedelta(days=i), v, 0.0, 0.0, 0.0) for i, v in enumerate(values)]
    preds = backtest.backtest_predictions(panel_df(spark, rows), SeasonalNaive(), folds, horizon)
    got = {(r.fold, r.step): (r.y, r.yhat, r.yhat_upper) for r in preds.collect()}
    n = len(values)
    assert len(got) == folds * horizon
    for k in range(folds):
        start = n - (folds - k) * horizon
        for h, y, _, hi in brute_forecast(values[:start], 7, horizon):
            gy, gyhat, ghi = got[(k, h)]
            assert gy == values[start + h - 1] and gyhat == y and abs(ghi - hi) < 1e-6
