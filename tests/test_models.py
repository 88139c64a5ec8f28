"""Learned models on made-up series with known structure: laws, recovery of planted patterns and a
historical-mean benchmark."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import panel_df
from demandflow.models import registry
from demandflow.models.additive import AdditiveModel
from demandflow.models.forecast import forecast
from demandflow.models.grouped import GroupedModel, future_dates
from demandflow.models.sarima import SeasonalArima, fit_coefficients
from demandflow.operators import backtest
from demandflow.plans.forecasting import ensure_recent_mean_registered

WEEK = np.array([1.0, 0.95, 0.95, 1.0, 1.1, 1.2, 0.3])


def _seasonal_rows(store, days, level, trend=0.0, noise=0.03, seed=0):
    rng = np.random.default_rng(seed)
    start = dt.date(2023, 1, 2)
    rows = []
    for i in range(days):
        y = (level + trend * i) * WEEK[i % 7] * (1 + rng.normal(0, noise))
        rows.append((store, start + dt.timedelta(days=i), float(max(y, 0.0)), 0.0, 0.0, 0.0))
    return rows


@pytest.fixture(scope="module")
def seasonal_panel(spark):
    rows = []
    for s, level in [(1, 1000.0), (2, 400.0), (3, 2500.0)]:
        rows += _seasonal_rows(s, 300, level, trend=0.5, seed=s)
    return panel_df(spark, rows).select("store", "ds", "y").cache()


def _mean_model():
    def fit(history, future, h):
        out = future_dates(history, h)
        m = float(history["y"].mean())
        out["yhat"], out["yhat_lower"], out["yhat_upper"] = m, m, m
        return out
    return GroupedModel("historical_mean", fit)


def _hold_out_wape(panel, model):
    p = backtest.backtest_predictions(panel, model, 1, 42)
    r = p.agg((100 * F.sum(F.abs(F.col("yhat") - F.col("y"))) / F.sum(F.abs("y"))).alias("w"), F.count("*").alias("n")).first()
    return r.w, r.n


def _laws(fc):
    bad = fc.filter((F.col("yhat") < 0) | (F.col("yhat_lower") > F.col("yhat")) | (F.col("yhat") > F.col("yhat_upper"))
                    | (F.col("yhat_lower") < 0)).count()
    assert bad == 0


def test_sarima_interval_never_narrows(seasonal_panel):
    fc = SeasonalArima().forecast(seasonal_panel, ["store"], 42).toPandas().sort_values(["store", "step"])
    for _, g in fc.groupby("store"):
        width = (g["yhat_upper"] - g["yhat"]).to_numpy()
        unclipped = g["yhat_lower"].to_numpy() > 0
        assert np.all(np.diff(width) >= -1e-9)
        assert unclipped.any()


def test_additive_recovers_weekly_pattern_and_trend(spark):
    start = dt.date(2023, 1, 2)
    rows = [(1, start + dt.timedelta(days=i), 500.0 + 2.0 * i + 80.0 * [0, 1, 2, 1, 0, -1, -3][i % 7], 0.0, 0.0, 0.0)
            for i in range(400)]
    panel = panel_df(spark, rows).select("store", "ds", "y")
    fc = AdditiveModel().forecast(panel, ["store"], 14).toPandas().sort_values("step")
    truth = np.array([500.0 + 2.0 * (399 + h) + 80.0 * [0, 1, 2, 1, 0, -1, -3][(399 + h) % 7] for h in range(1, 15)])
    assert np.max(np.abs(fc["yhat"].to_numpy() - truth)) < 0.03 * truth.mean()


def test_failed_series_go_to_diagnostics(spark, seasonal_panel):
    def fit(history, future, h):
        if history["y"].iloc[0] > 2000:
            raise RuntimeError("made-up failure for the test")
        out = future_dates(history, h)
        out["yhat"] = out["yhat_lower"] = out["yhat_upper"] = 1.0
        return out
    model = GroupedModel("flaky", fit)
    fc = model.forecast(seasonal_panel, ["store"], 5)
    assert sorted(r.store for r in fc.select("store").distinct().collect()) == [1, 2]
    diag = model.diagnostics().collect()
    assert [r.store for r in diag] == [3] and "made-up failure" in diag[0].error


def test_registered_function_runs_in_backtests(seasonal_panel):
    name = "last_value_for_test"
    if name not in registry.available_models():
        def last(history, future, h):
            out = future_dates(history, h)
            v = float(history["y"].iloc[-1])
            out["yhat"] = out["yhat_lower"] = out["yhat_upper"] = v
            return out
        registry.register_series_function(name, last)
    m = backtest.backtest_metrics(seasonal_panel, registry.build_model(name), 2, 14)
    assert {r.n for r in m.collect()} == {28}
    registry.unregister_model(name)


def test_compare_ranks_every_model_per_series(seasonal_panel):
    from demandflow.plans.forecasting import compare
    board = compare(seasonal_panel, ["store"], models=["seasonal_naive", "prophet"], folds=2, horizon_days=14).collect()
    by_store = {}
    for r in board:
        by_store.setdefault(r.store, []).append((r.rank, r.model, r.n))
    assert sorted(by_store) == [1, 2, 3]
    for rows in by_store.values():
        assert sorted(x[0] for x in rows) == [1, 2] and all(x[2] == 28 for x in rows)


def _planted_arima(phi, theta, n, seed=1):
    """Made-up demand whose differences follow an ARMA(1, 1) with known coefficients."""
    e = np.random.default_rng(seed).normal(0, 1, n)
    w = np.zeros(n)
    for t in range(1, n):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    return np.cumsum(w)


@pytest.mark.parametrize("phi, n", [(0.6, 3000), (1.02, 300)])
def test_sarima_recovers_planted_coefficients(phi, n):
    got = fit_coefficients(_planted_arima(phi, 0.4, n), np.zeros((n, 0)), (1, 1, 1), (0, 0, 0))
    assert abs(got[0] - phi) < 0.06 and abs(got[1] - 0.4) < 0.12


def test_sarima_effect_of_regressors_and_constant_flag():
    x = np.column_stack([np.random.default_rng(5).random(600) < 0.3, np.zeros(600)]).astype(float)
    got = fit_coefficients(_planted_arima(0.3, 0.2, 600) + 50 * x[:, 0], x)
    assert abs(got[-2] - 50) < 1 and np.all(np.isfinite(got))


def test_sarima_reports_a_series_it_cannot_fit(spark, seasonal_panel):
    short = panel_df(spark, _seasonal_rows(9, 8, 100.0)).select("store", "ds", "y")
    model = SeasonalArima()
    fc = model.forecast(seasonal_panel.unionByName(short), ["store"], 7)
    assert {r.store for r in fc.select("store").distinct().collect()} == {1, 2, 3}
    assert [(r.store, "too few" in r.error) for r in model.diagnostics().collect()] == [(9, True)]


@pytest.mark.parametrize("keys", [["store"], []], ids=["stores", "total"])
@pytest.mark.parametrize("name", ["seasonal_naive", "sarima", "prophet", "gbm", "recent_mean"])
def test_every_model_by_name_with_and_without_regressors(spark, name, keys):
    ensure_recent_mean_registered()
    panel = panel_df(spark, [(*r[:3], float(i % 3 == 0), 0.0, 0.0) for i, r in enumerate(_seasonal_rows(1, 120, 500.0))])
    params = {"max_iter": 2} if name == "gbm" else {}
    for regressors in ([], ["promo"]):
        fc = forecast(panel.select(*keys, "ds", "y", "promo", "school_holiday", "state_holiday"), name, 3, keys,
                      regressors=regressors, replay_regressors=True, **params)
        assert sorted(r.step for r in fc.collect()) == [1, 2, 3]


def test_registered_functions_cost_one_small_frame_a_series(spark):
    """Rows of a series travel as Arrow tables; planned days of a store without history bring no forecast."""
    def seen(history, future, h):
        assert list(history.columns) == ["ds", "y", "promo"] and history["ds"].is_monotonic_increasing
        return future_dates(history, h).assign(yhat=future["promo"] + history["y"].iloc[-1], yhat_lower=0.0, yhat_upper=99.0)

    train = spark.sql("SELECT store, date_add(DATE'2024-01-05', -i) ds, CAST(5 - i AS DOUBLE) y, 0D promo FROM VALUES (1), (NULL) s(store), (SELECT explode(sequence(0, 4)) i)")
    ahead = spark.sql("SELECT store, step, CAST(step AS DOUBLE) promo FROM VALUES (1), (2) s(store), (SELECT explode(sequence(1, 2)) step)")
    model = GroupedModel("seen", seen, regressors=["promo"])
    found = model.forecast(train, ["store"], 2, ahead)
    assert "InPandas" not in found._jdf.queryExecution().toString()
    assert [(r.store, r.step, str(r.ds), r.yhat) for r in found.orderBy("step").collect()] == [(1, 1, "2024-01-06", 6.0), (1, 2, "2024-01-07", 7.0)]
    assert [(r.store, r.error) for r in model.diagnostics().collect()] == [(None, "ValueError: future regressors do not cover all 2 steps")]
