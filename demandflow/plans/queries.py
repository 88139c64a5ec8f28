"""The jobs of the library, one function of ``(spark, data_dir)`` per report.

``data_dir`` is a folder holding the raw Parquet tables ``store_reports``,
``store_master``, ``supply_terms``, ``stock_positions``, ``promo_calendar``
and ``scenarios``. Every job reads whole tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.errors import InvalidArgumentError
from demandflow.models.naive import SeasonalNaive
from demandflow.operators import backtest, features, feeds, horizon, policies, reports, scenarios, series
from demandflow.plans.inputs import Inputs
from demandflow.session import work_dir
from demandflow.sources.terms_table import merge_terms

HORIZON = 42
FOLDS = 4
TOP_STORES = 50


# Curation and feeds -------------------------------------------------------


def current_supply_terms(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Replenishment terms in force per store at the end of the history, merged into the table of current terms."""
    return merge_terms(spark, Inputs(spark, data_dir).terms, table_path or work_dir(spark, "current-terms"))


def latest_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest on-hand count per store."""
    return feeds.latest_positions(Inputs(spark, data_dir).positions)


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, whether its report history can train a forecast."""
    return series.validate_history(Inputs(spark, data_dir).valid)


# Series -------------------------------------------------------------------

def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_catalog(Inputs(spark, data_dir).sales)


def demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).panel


def total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).total


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_tail(Inputs(spark, data_dir).panel, 90)


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stats


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.weekday_profile(Inputs(spark, data_dir).sales)


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.demand_trend(Inputs(spark, data_dir).panel)


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.data_completeness(Inputs(spark, data_dir).sales)


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.top_series(Inputs(spark, data_dir).sales, TOP_STORES)


# Features and horizon -----------------------------------------------------

def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(Inputs(spark, data_dir).panel)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_features(Inputs(spark, data_dir).panel)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_features(Inputs(spark, data_dir).panel)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table(Inputs(spark, data_dir).panel)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_rows(features.feature_table(Inputs(spark, data_dir).panel))


def seasonal_residual_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.seasonal_residual_std(Inputs(spark, data_dir).panel)


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon.future_calendar(Inputs(spark, data_dir).panel, HORIZON)


def future_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return horizon.future_regressors(horizon.future_calendar(inp.panel, HORIZON), inp.calendar)


def replay_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon.replay_regressors(Inputs(spark, data_dir).panel, HORIZON)


# Seasonal-naive forecasts and backtests -----------------------------------

def _naive_forecast(inp: Inputs) -> DataFrame:
    return SeasonalNaive().forecast(inp.panel.select("store", "ds", "y"), ["store"], HORIZON)


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _naive_forecast(Inputs(spark, data_dir))
    return fc.select("store", "model", "step", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_total_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    total = Inputs(spark, data_dir).total.select("ds", "y")
    return SeasonalNaive().forecast(total, [], HORIZON)


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 180 actual days of each store followed by its forecast and band."""
    inp = Inputs(spark, data_dir)
    actual = series.series_tail(inp.panel, 180).select(
        "store", "ds", F.lit("actual").alias("kind"), F.col("y").alias("value"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
    )
    fc = _naive_forecast(inp).select(
        "store", "ds", F.lit("forecast").alias("kind"), F.col("yhat").alias("value"),
        F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"),
    )
    return actual.unionByName(fc)


def backtest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.backtest_splits(Inputs(spark, data_dir).panel, FOLDS, HORIZON)


def _naive_predictions(inp: Inputs) -> DataFrame:
    return backtest.backtest_predictions(inp.panel.select("store", "ds", "y"), SeasonalNaive(), FOLDS, HORIZON)


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _naive_predictions(Inputs(spark, data_dir)).drop("model")


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.score(_naive_predictions(Inputs(spark, data_dir)), ["store"], FOLDS)


def backtest_total_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    total = Inputs(spark, data_dir).total.select("ds", "y")
    preds = backtest.backtest_predictions(total, SeasonalNaive(), FOLDS, HORIZON, keys=[])
    return backtest.score(preds, [], FOLDS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive variants of season 1, 7 and 14 ranked per store by backtest WAPE."""
    seasons = [SeasonalNaive(season=m, label=f"seasonal_naive_{m}") for m in (1, 7, 14)]
    preds = backtest.naive_predictions_in_place(Inputs(spark, data_dir).panel.select("store", "ds", "y"), seasons, FOLDS, HORIZON)
    ranked = backtest.leaderboard(backtest.score(preds, ["store"], FOLDS))
    return ranked.select("store", "model", "rank", "wape", "wape_2dp", "mae", "rmse", "mape", "smape", "bias", "bias_pct", "n")


def backtest_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the seasonal-naive band holds the actual demand of each store's test days."""
    return backtest.interval_coverage(_naive_predictions(Inputs(spark, data_dir)))


def accuracy_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return reports.accuracy_by_store_type(_naive_predictions(inp), inp.master)


# Policies and alerts ------------------------------------------------------

def series_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies.series_policies(Inputs(spark, data_dir).stats)


def store_totals(inp: Inputs, stores: list[int] | None = None) -> DataFrame:
    """One pass over the curated rows: every store's all-time total and recent statistics."""
    daily = inp.sales.select("store", "ds", "sales")
    if stores is not None:
        daily = daily.filter(F.col("store").isin([int(s) for s in stores]))
    return series.demand_stats(daily, value="sales", with_total=True)


def alerts_from_totals(inp: Inputs, totals: DataFrame, top_n: int | None = TOP_STORES) -> DataFrame:
    """Policies of the top stores (all given stores when ``top_n`` is None), classified against the latest counts."""
    top = totals if top_n is None else totals.orderBy(F.col("total_sales").desc(), F.col("store").asc()).limit(top_n)
    pol = policies.series_policies(top)
    alerts = policies.classify(pol, feeds.latest_positions(inp.positions))
    return alerts.select("store", *policies.ALERT_COLUMNS)


def stock_alert_table(inp: Inputs, stores: list[int] | None = None, top_n: int = TOP_STORES) -> DataFrame:
    """Top stores by sales, policies from recent demand, classified against the latest counts.

    One pass over the curated rows gives every store's all-time total and
    recent statistics; the top stores are then a per-partition top-n over
    one row per store. An explicit ``stores`` list replaces the top-n choice
    and is pushed down to the scan; a store without sales in it is an error.
    """
    totals = store_totals(inp, stores)
    if stores is not None:
        unknown = {int(s) for s in stores} - {r["store"] for r in totals.select("store").collect()}
        if unknown:
            raise InvalidArgumentError(f"stores without sales: {sorted(unknown)}")
    return alerts_from_totals(inp, totals, None if stores is not None else top_n)


def stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_alert_table(Inputs(spark, data_dir))


def terms_based_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    pol, _ = policies.terms_policies(inp.stats, feeds.current_terms(inp.terms))
    return pol


def terms_based_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    pol, _ = policies.terms_policies(inp.stats, feeds.current_terms(inp.terms))
    alerts = policies.classify(pol, feeds.latest_positions(inp.positions))
    return alerts.select("store", "reorder_point", "overstock_threshold", "on_hand", "days_of_cover", "status")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies.status_counts(stock_alert_table(Inputs(spark, data_dir)))


def alerts_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies.alerts_by_status(stock_alert_table(Inputs(spark, data_dir)), "at_risk")


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures; store count and total demand come from the same per-store pass as the alerts."""
    inp = Inputs(spark, data_dir)
    totals = store_totals(inp)
    return reports.network_kpis(inp.total, totals, alerts_from_totals(inp, totals))


def policy_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies.sensitivity_grid(Inputs(spark, data_dir).stats)


def stockout_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return reports.stockout_horizon(_naive_forecast(inp), feeds.latest_positions(inp.positions))


# What-if ------------------------------------------------------------------

def scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return scenarios.scenario_forecast(_naive_forecast(inp), scenarios.valid_scenarios(inp.scenarios))


def scenario_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return scenarios.scenario_policy(inp.stats, scenarios.valid_scenarios(inp.scenarios))


def projected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return scenarios.projected_demand(_naive_forecast(inp), scenarios.valid_scenarios(inp.scenarios))


def scenario_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return scenarios.scenario_deltas(inp.stats, _naive_forecast(inp), scenarios.valid_scenarios(inp.scenarios))


# Reports ------------------------------------------------------------------

def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_rollup(Inputs(spark, data_dir).curated)


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promo_lift(Inputs(spark, data_dir).sales)


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_anomalies(Inputs(spark, data_dir).sales)


def yoy_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yoy_weekly_growth(Inputs(spark, data_dir).sales)


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_report_audit(Inputs(spark, data_dir).valid)


def demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_quantiles(Inputs(spark, data_dir).sales)


def report_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_latency_quantiles(Inputs(spark, data_dir).valid)


def approx_distinct_stores_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_stores_daily(Inputs(spark, data_dir).valid)


# Diagnostics ----------------------------------------------------------------

def backtest_too_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores too short for the default backtest, with their row counts."""
    return backtest.too_short(Inputs(spark, data_dir).panel, FOLDS, HORIZON)


def rejected_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios refused because their multiplier is not > 0."""
    return scenarios.rejected_scenarios(Inputs(spark, data_dir).scenarios)


def invalid_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with positive demand whose current terms are invalid, so they get no terms-based policy."""
    inp = Inputs(spark, data_dir)
    return policies.terms_policies(inp.stats, feeds.current_terms(inp.terms))[1]


def alert_count_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerted stores whose latest count is missing or negative."""
    return policies.alert_diagnostics(stock_alert_table(Inputs(spark, data_dir)))
