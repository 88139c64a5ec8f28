"""Seasonal-naive forecasts and rolling-origin backtests on hand-made series."""

import pytest
from pyspark.sql import functions as F

from builders import panel_df, series_rows
from demandflow.errors import InvalidArgumentError
from demandflow.models.naive import SeasonalNaive
from demandflow.operators import backtest


def _yhat(df, store):
    return [r.yhat for r in df.filter(F.col("store") == store).orderBy("step").collect()]


def test_short_history_is_padded_with_last_value(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", [1, 2, 3]))
    assert _yhat(SeasonalNaive().forecast(p, ["store"], 9), 1) == [3, 3, 3, 3, 1, 2, 3, 3, 3]


def test_repeats_last_week(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", list(range(7)) * 2))
    fc = SeasonalNaive().forecast(p, ["store"], 7)
    assert _yhat(fc, 1) == list(range(7))
    r = fc.first()
    assert r.yhat_lower == r.yhat and r.yhat_upper == r.yhat


def test_band_and_single_row_series(spark):
    values = [10, 20, 30, 40, 50, 60, 70, 12, 22, 30, 40, 50, 60, 70]
    p = panel_df(spark, series_rows(1, "2024-01-01", values) + series_rows(2, "2024-01-01", [5]))
    fc = SeasonalNaive().forecast(p, ["store"], 3)
    assert fc.filter("store = 2").count() == 0
    s = __import__("statistics").stdev([2, 2, 0, 0, 0, 0, 0])
    r = fc.filter("store = 1 AND step = 1").first()
    assert r.yhat_upper - r.yhat == pytest.approx(1.96 * s)
    assert r.yhat_lower == max(r.yhat - 1.96 * s, 0)


def test_season_must_be_positive():
    with pytest.raises(InvalidArgumentError):
        SeasonalNaive(season=0)


def test_splits_known_layout(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", range(100)) + series_rows(2, "2024-01-01", range(15)))
    got = [(r.fold, r.n_train) for r in backtest.backtest_splits(p, 3, 10).orderBy("fold").collect()]
    assert got == [(0, 70), (1, 80), (2, 90)]
    assert [r.store for r in backtest.too_short(p, 3, 10).collect()] == [2]


def test_minimum_length_boundary(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", range(40)) + series_rows(2, "2024-01-01", range(39)))
    assert {r.store for r in backtest.backtest_splits(p, 3, 10).collect()} == {1}


def test_pooled_count(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", [i % 7 + i * 0.1 for i in range(120)]))
    m = backtest.backtest_metrics(p, SeasonalNaive(), folds=2, horizon=14).first()
    assert m.n == 28 and m.folds == 2


def test_no_leakage_from_test_window(spark):
    base = [float(i % 7) + 5 for i in range(300)]
    changed = base[:216] + [999.0] * 84
    a = backtest.backtest_predictions(panel_df(spark, series_rows(1, "2024-01-01", base)), SeasonalNaive(), 2, 42)
    b = backtest.backtest_predictions(panel_df(spark, series_rows(1, "2024-01-01", changed)), SeasonalNaive(), 2, 42)
    def fold0(df):
        return [(r.step, r.yhat, r.yhat_upper) for r in df.filter("fold = 0").orderBy("step").collect()]

    assert fold0(a) == fold0(b)


def test_leaderboard_orders_by_wape_then_name(spark):
    rows = [(1, "b", 10.0, 3), (1, "a", 10.0, 3), (1, "c", None, 3), (1, "d", 5.0, 3), (1, "e", 1.0, 2)]
    m = spark.createDataFrame(rows, "store long, model string, wape double, n long")
    got = [r.model for r in backtest.leaderboard(m, complete_n=3).orderBy("rank").collect()]
    assert got == ["d", "a", "b", "c"]


def test_forecast_by_name_and_regressor_rules(spark):
    from demandflow.errors import SchemaError
    from demandflow.models.forecast import forecast
    p = panel_df(spark, series_rows(1, "2024-01-01", list(range(7)) * 3))
    assert [r.yhat for r in forecast(p, "seasonal_naive", 7).orderBy("step").collect()] == list(range(7))
    with pytest.raises(ValueError):
        forecast(p, "prophet", 7, regressors=["promo"])
    with pytest.raises(SchemaError):
        forecast(p.drop("y"), "seasonal_naive", 7)
    out = forecast(p, "prophet", 7, regressors=["promo"], replay_regressors=True)
    assert out.count() == 7
