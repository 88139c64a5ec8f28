"""Jobs that compare all models, over the smallest data folder and hand-made series."""

import datetime as dt
import os

import pytest

from demandflow.errors import InvalidArgumentError
from demandflow.models.registry import build_model, register_series_function, unregister_model
from demandflow.plans import forecasting
from demandflow.plans.inputs import Inputs
from demandflow.plans.queries import stock_alert_table
from demandflow.sources.terms_table import merge_terms

MODELS = {"seasonal_naive", "sarima", "gbm", "prophet"}


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_all_models_are_ranked_on_the_total(spark, small):
    board = {r.model: r for r in forecasting.compare_models_total(spark, small).collect()}
    assert set(board) == MODELS and sorted(r["rank"] for r in board.values()) == [1, 2, 3, 4]
    for r in board.values():
        assert r.n == 168 and r.mae <= r.rmse and abs(r.bias) <= r.mae
        assert r.wape <= 1.25 * board["seasonal_naive"].wape
    assert [r.model for r in sorted(board.values(), key=lambda r: r.wape)] == [r.model for r in sorted(board.values(), key=lambda r: r["rank"])]


def test_all_models_forecast_the_total_side_by_side(spark, small):
    rows = forecasting.forecast_total_all_models(spark, small).collect()
    assert {(r.model, r.step) for r in rows} == {(m, s) for m in MODELS for s in range(1, 43)} and len(rows) == 168
    assert all(0 <= r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
    with pytest.raises(InvalidArgumentError):
        forecasting.forecast_total_all_models(spark, small, store=-1)
    with pytest.raises(InvalidArgumentError):
        forecasting.forecast_total_all_models(spark, small, models=["no such model"])


def test_no_scored_model_is_an_error(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=d), 1.0) for d in range(50)]
    with pytest.raises(ValueError, match="no model could be scored"):
        forecasting.rank_for_one_series(spark.createDataFrame(days, "ds date, y double"), ["seasonal_naive", "prophet"])


def test_terms_merge_in_any_order(spark, tmp_path):
    def change(terms_id, day, lead):
        at = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
        return (terms_id, 1, lead, 0.0, 0.9, 10.0, 1.0, at, at)

    schema = ("terms_id long, Store long, lead_time_days double, lead_time_std double, service_level double, "
              "ordering_cost double, holding_cost double, effective_at timestamp, recorded_at timestamp")
    path = str(tmp_path / "terms")
    for rows, want in (([], []), ([change(2, 9, None)], [(1, 2, 7.0)]), ([change(1, 3, 4.0)], [(1, 2, 7.0)]), ([change(3, 9, 5.0)], [(1, 3, 5.0)])):
        got = merge_terms(spark, spark.createDataFrame(rows, schema), path)
        assert [(r.store, r.terms_id, r.lead_time_days) for r in got.collect()] == want


def days_of(store, n, level=10.0):
    """Made-up demand with a promotion every fifth day that adds six times the level."""
    flag = lambda d: float(d % 5 == 0)
    return [(store, dt.date(2024, 1, 1) + dt.timedelta(days=d), level * (1 + d % 7 + 6 * flag(d)), flag(d), 0.0, 0.0) for d in range(n)]


PANEL = "store long, ds date, y double, promo double, school_holiday double, state_holiday double"


def test_models_that_fail_are_listed_and_the_others_go_on(spark):
    short = spark.createDataFrame(days_of(1, 20), PANEL).select("ds", "y")
    found = {name: build_model(name).forecast_all(short, [], 5) for name in MODELS}
    assert {name for name, (rows, _) in found.items() if rows.count() == 5} == MODELS - {"gbm"}
    assert {name: missing.count() for name, (_, missing) in found.items()} == {name: int(name == "gbm") for name in MODELS}
    assert "30 days" in found["gbm"][1].first().error


def test_a_broken_model_holds_up_no_comparison(spark):
    def broken(history, future, horizon_days):
        raise RuntimeError("made up")

    register_series_function("broken", broken)
    try:
        panel = spark.createDataFrame(days_of(1, 60) + days_of(2, 12), PANEL).select("store", "ds", "y")
        board, failed = forecasting.compare_all(panel, ["store"], ["seasonal_naive", "broken", "gbm"], folds=2, horizon_days=14)
        assert {(r.store, r.model) for r in board.collect()} == {(1, "seasonal_naive"), (1, "gbm")}
        assert {(r.store, r.fold, r.model) for r in failed.collect()} == {(1, 0, "broken"), (1, 1, "broken")}
    finally:
        unregister_model("broken")


def test_no_series_long_enough_gives_an_empty_comparison(spark):
    board, _ = forecasting.compare_all(spark.createDataFrame(days_of(1, 12), PANEL).select("store", "ds", "y"), ["store"], ["seasonal_naive", "gbm"])
    assert board.isEmpty()


def test_known_promotions_improve_models_that_use_them(spark):
    gain, failed = forecasting.regressor_gain(spark.createDataFrame(days_of(1, 150), PANEL), ["seasonal_naive", "sarima", "prophet"], folds=2, horizon_days=14)
    got = {r.model: r for r in gain.collect()}
    assert got["seasonal_naive"].wape_with == got["seasonal_naive"].wape_without
    assert got["sarima"].gain_pct > 20 and got["prophet"].gain_pct > 20
    assert failed.isEmpty() and all(r.n == 28 for r in got.values())


def test_arima_with_planned_promotions(spark, small):
    rows = forecasting.forecast_arima_with_regressors(spark, small).collect()
    at = {(r.store, r.step, r.interval_level): r for r in rows}
    assert len(at) == len(rows) and {lv for _, _, lv in at} == {0.8, 0.95}
    for (store, step, level), r in at.items():
        assert 0 <= r.yhat_lower <= r.yhat <= r.yhat_upper
        if level == 0.8:
            wide = at[store, step, 0.95]
            assert wide.yhat == pytest.approx(r.yhat) and wide.yhat_lower <= r.yhat_lower and r.yhat_upper <= wide.yhat_upper


def test_a_saved_leaderboard_is_read_again(spark, small, monkeypatch):
    board = spark.createDataFrame([("made up", 1)], "model string, rank int")
    monkeypatch.setattr(forecasting, "rank_for_one_series", lambda panel: board)
    first = forecasting.backtest_leaderboard_job(spark, small, store=1).collect()
    monkeypatch.setattr(forecasting, "rank_for_one_series", lambda panel: pytest.fail("computed again"))
    assert forecasting.backtest_leaderboard_job(spark, small, store=1).collect() == first


def test_alerts_of_an_unknown_store_are_an_error(spark, small):
    with pytest.raises(InvalidArgumentError, match="-5"):
        stock_alert_table(Inputs(spark, small), stores=[1, -5])
