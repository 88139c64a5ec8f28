"""Jobs built on the learned models: forecasts, model comparison and the what-if report.

Each job reads the raw tables of a data folder (see ``queries``) and returns
a DataFrame. Fits run on executors; only fold numbers and one cut-off date
per fold reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.errors import InvalidArgumentError
from demandflow.models.additive import AdditiveModel
from demandflow.models.gbm import BoostedTrees
from demandflow.models.grouped import future_dates
from demandflow.models.registry import available_models, build_model, register_series_function
from demandflow.models.sarima import SeasonalArima
from demandflow.operators import backtest, horizon, scenarios
from demandflow.operators.series import REGRESSORS
from demandflow.plans.inputs import Inputs
from demandflow.session import ensure_checkpoint_dir
from demandflow.sources.reports_csv import cached_csv_report
from demandflow.sources.series_table import fingerprint

HORIZON = 42
FOLDS = 4
COMPARED = ["seasonal_naive", "sarima", "gbm", "prophet"]


def _panel(inp: Inputs) -> DataFrame:
    return inp.panel.select("store", "ds", "y")


def forecast_seasonal_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecasts of every store; stores whose fit fails are left out."""
    return SeasonalArima().forecast(_panel(Inputs(spark, data_dir)), ["store"], HORIZON)


def seasonal_arima_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose seasonal ARIMA fit failed, with the reason."""
    model = SeasonalArima()
    model.forecast(_panel(Inputs(spark, data_dir)), ["store"], HORIZON)
    return model.diagnostics()


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend plus weekly and yearly seasonality forecasts of every store."""
    return AdditiveModel().forecast(_panel(Inputs(spark, data_dir)), ["store"], HORIZON)


def additive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose additive fit failed, with the reason."""
    model = AdditiveModel()
    model.forecast(_panel(Inputs(spark, data_dir)), ["store"], HORIZON)
    return model.diagnostics()


def forecast_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree forecasts of every store with 30+ days of history."""
    return BoostedTrees().forecast(_panel(Inputs(spark, data_dir)), ["store"], HORIZON)


def _covered_future(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    fut = horizon.future_regressors(horizon.future_calendar(inp.panel, HORIZON), inp.calendar)
    missing = horizon.uncovered_stores(fut)
    return fut.join(missing.select("store"), "store", "left_anti"), missing


def forecast_with_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with planned promotions and holidays as features.

    Stores whose plan leaves a forecast day uncovered or null are left out
    (see ``stores_lacking_regressors``); recent regressors are never replayed
    in their place.
    """
    inp = Inputs(spark, data_dir)
    fut, _ = _covered_future(inp)
    model = BoostedTrees(regressors=REGRESSORS)
    return model.forecast(inp.panel, ["store"], HORIZON, future=fut)


def stores_lacking_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _covered_future(Inputs(spark, data_dir))[1]


def recent_mean(history: pd.DataFrame, future: pd.DataFrame | None, horizon_days: int) -> pd.DataFrame:
    """A user-style model: the mean of the last 28 days, with a band of two standard deviations."""
    recent = history["y"].to_numpy(dtype=float)[-28:]
    mean = float(recent.mean())
    spread = float(recent.std(ddof=1)) if len(recent) > 1 else 0.0
    out = future_dates(history, horizon_days)
    out["yhat"] = mean
    out["yhat_lower"] = max(mean - 2 * spread, 0.0)
    out["yhat_upper"] = mean + 2 * spread
    return out


def ensure_recent_mean_registered() -> str:
    if "recent_mean" not in available_models():
        register_series_function("recent_mean", recent_mean)
    return "recent_mean"


def custom_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model registered by name at run time, forecasting every store like the built-in ones."""
    name = ensure_recent_mean_registered()
    return build_model(name).forecast(_panel(Inputs(spark, data_dir)), ["store"], HORIZON)


def custom_forecaster_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered model scored by the same rolling-origin backtest as the built-in models."""
    name = ensure_recent_mean_registered()
    return backtest.backtest_metrics(_panel(Inputs(spark, data_dir)), build_model(name), FOLDS, HORIZON)


def _once(df: DataFrame) -> DataFrame:
    """Compute a panel that several models read, once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _tested(panel: DataFrame, keys: Sequence[str], models: Sequence[str], folds: int, horizon_days: int,
            regressors: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    built = [build_model(name, regressors) for name in models]
    return backtest.backtest_models(_once(panel), built, folds, horizon_days, keys, bool(regressors))


def compare_all(panel: DataFrame, keys: Sequence[str], models: Sequence[str] = COMPARED, folds: int = FOLDS,
                horizon_days: int = HORIZON, regressors: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Backtest several models and rank them per series by pooled WAPE; also the failures, with the reason.

    A model missing test points of a series (a failed fit in some fold) is not ranked for that
    series. ``regressors`` are columns of the panel that all models may use.
    """
    tested, failed = _tested(panel, keys, models, folds, horizon_days, regressors)
    return backtest.leaderboard(backtest.score(tested, keys, folds), keys, complete_n=folds * horizon_days), failed


def compare(panel: DataFrame, keys: Sequence[str], models: Sequence[str] = COMPARED, folds: int = FOLDS,
            horizon_days: int = HORIZON, regressors: Sequence[str] = ()) -> DataFrame:
    """The leaderboard of ``compare_all``."""
    return compare_all(panel, keys, models, folds, horizon_days, regressors)[0]


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal naive, seasonal ARIMA, boosted trees and the additive model ranked per store."""
    return compare(_panel(Inputs(spark, data_dir)), ["store"])


def comparison_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores, folds and models that ``compare_models`` leaves out because a fit failed, with the reason."""
    return compare_all(_panel(Inputs(spark, data_dir)), ["store"])[1]


def rank_for_one_series(panel: DataFrame, models: Sequence[str] = COMPARED) -> DataFrame:
    """The leaderboard of a single series (``ds, y``); an error if no model could be scored."""
    board, failed = compare_all(panel, [], models)
    board = _once(board)
    if board.isEmpty():
        reasons = [f"{r.model}, fold {r.fold}: {r.error}" for r in failed.collect()]
        raise ValueError("no model could be scored: " + ("; ".join(reasons) or "the series is too short"))
    return board


def compare_models_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four models ranked on the demand of the whole network."""
    board = rank_for_one_series(Inputs(spark, data_dir).total.select("ds", "y"))
    return board.select("model", "rank", "folds", "wape", "mae", "rmse", "mape", "smape", "bias", "bias_pct", "n")


def backtest_leaderboard_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, store: int | None = None) -> DataFrame:
    """The command-line backtest: a model leaderboard for the network total or one store, kept as a CSV report.

    The report's path is keyed by scope, horizon, fold count and the state of the feed, so a
    leaderboard is reused only for what it was computed from.
    """
    inp = Inputs(spark, data_dir)
    config = {"scope": "total" if store is None else f"store-{store}", "horizon": HORIZON, "folds": FOLDS, "feed": fingerprint(inp.reports)}
    return cached_csv_report(spark, "leaderboard", config, lambda: rank_for_one_series(scope_panel(inp, store)), output_dir)


def scope_panel(inp: Inputs, store: int | None = None) -> DataFrame:
    """Daily demand (``ds, y``) of one store, or of the whole network; an unknown store is an error."""
    if store is None:
        return inp.total.select("ds", "y")
    panel = _once(inp.panel.filter(F.col("store") == int(store)).select("ds", "y"))
    if panel.isEmpty():
        raise InvalidArgumentError(f"store {store} has no sales")
    return panel


def _side_by_side(spark: SparkSession, data_dir: str, store: int | None, models: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    panel = _once(scope_panel(Inputs(spark, data_dir), store))
    found = {name: build_model(name).forecast_all(panel, [], HORIZON) for name in models}
    failed = [missing.select(F.lit(name).alias("model"), "error") for name, (_, missing) in found.items()]
    return reduce(DataFrame.unionByName, [f for f, _ in found.values()]), reduce(DataFrame.unionByName, failed)


def forecast_total_all_models(spark: SparkSession, data_dir: str, store: int | None = None,
                              models: Sequence[str] = COMPARED) -> DataFrame:
    """Forecasts of the network total, or of one store, by every model side by side; a model that fails is absent."""
    return _side_by_side(spark, data_dir, store, models)[0]


def failed_total_models(spark: SparkSession, data_dir: str, store: int | None = None, models: Sequence[str] = COMPARED) -> DataFrame:
    """Models that ``forecast_total_all_models`` leaves out, with the reason."""
    return _side_by_side(spark, data_dir, store, models)[1]


def interval_coverage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often held-out demand fell inside each model's band, per store.

    Models that failed on a fold of a store have no row there; ``comparison_failures`` lists them.
    """
    tested, _ = _tested(_panel(Inputs(spark, data_dir)), ["store"], COMPARED, FOLDS, HORIZON)
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return backtest.interval_coverage(tested, also=[F.count_if(inside).alias("n_inside")]).filter(F.col("n") == FOLDS * HORIZON).select(
        "store", "model", "n", "n_inside", "coverage", "mean_width")


def regressor_gain(panel: DataFrame, models: Sequence[str] = COMPARED, folds: int = FOLDS, horizon_days: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """Backtest every model with and without the panel's regressors; the gain per store and model, and the failures.

    A model that fails on a fold of a store, in either run, has no gain there.
    """
    panel = _once(panel)
    plain, failed = _tested(panel.select("store", "ds", "y"), ["store"], models, folds, horizon_days)
    told, failed_told = _tested(panel, ["store"], models, folds, horizon_days, REGRESSORS)
    score = lambda rows, name: backtest.score(rows, ["store"], folds).filter(F.col("n") == folds * horizon_days).select("store", "model", "n", F.col("wape").alias(name))
    without, with_them = F.col("wape_without"), F.col("wape_with")
    gain = score(plain, "wape_without").join(score(told, "wape_with").drop("n"), ["store", "model"]).select(
        "store", "model", without, with_them, F.when(without != 0, 100 * (without - with_them) / without).alias("gain_pct"), "n")
    runs = failed.withColumn("regressors", F.lit(False)).unionByName(failed_told.withColumn("regressors", F.lit(True)))
    return gain, runs


def regressor_gain_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much knowing promotions and holidays ahead improves each model's backtest, per store."""
    return regressor_gain(Inputs(spark, data_dir).panel)[0]


def forecast_arima_with_regressors(spark: SparkSession, data_dir: str, levels: Sequence[float] = (0.8, 0.95), **orders) -> DataFrame:
    """Seasonal ARIMA forecasts that know planned promotions and holidays, with an interval of each level.

    Stores whose plan leaves a day open are left out; ``stores_lacking_regressors`` lists them.
    """
    inp = Inputs(spark, data_dir)
    fut = _once(_covered_future(inp)[0])
    panel = _once(inp.panel.join(fut.select("store").distinct(), "store", "left_semi"))
    return SeasonalArima(regressors=REGRESSORS, **orders).forecast_levels(panel, ["store"], HORIZON, levels, fut)


def what_if_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree base forecast, scaled per scenario, with scenario policies and their deltas per store."""
    inp = Inputs(spark, data_dir)
    what_if = scenarios.valid_scenarios(inp.scenarios)
    base = BoostedTrees().forecast(_panel(inp), ["store"], HORIZON)
    stats = inp.stats
    deltas = scenarios.scenario_deltas(stats, base, what_if)
    policy = scenarios.scenario_policy(stats, what_if).select(
        "store", "scenario", "avg_daily_demand", "demand_std", "lead_time_days", "service_level",
        "order_quantity", "overstock_threshold")
    return deltas.join(policy, ["store", "scenario"])
