"""Jobs that plan ahead or look back: orders to place, the status of every stock count, forecasts that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.models.gbm import BoostedTrees
from demandflow.models.naive import SeasonalNaive
from demandflow.models.registry import build_model
from demandflow.operators import feeds, policies, revisions
from demandflow.operators.best_model import BestForecasts, best_forecasts
from demandflow.operators.features import seasonal_residual_std
from demandflow.operators.forecast_policies import forecast_policies
from demandflow.operators.policy_replay import replay_policies
from demandflow.operators.reconcile import reconcile
from demandflow.operators.replenishment import replenishment_plan as plan_orders
from demandflow.operators.reports import normalized_store_type
from demandflow.operators.series import gap_fill
from demandflow.operators.stock_history import low_stock_episodes, status_history
from demandflow.plans.inputs import Inputs
from demandflow.plans.forecasting import COMPARED
from demandflow.session import ensure_checkpoint_dir, work_dir
from demandflow.sources.series_table import fingerprint, has_table

HORIZON = 42
#: A store takes part in reconciled forecasts if it has so many days of history and its last is so recent.
LEAST_DAYS, RECENT_DAYS = 30, 28


def _history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inp = Inputs(spark, data_dir)
    return status_history(inp.positions, inp.sales, inp.terms)


def stock_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock status of every store from count to count, each judged by what was known at its moment."""
    return _history(spark, data_dir)[0]


def unjudged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock counts that ``stock_status_history`` leaves out, with the reason."""
    return _history(spark, data_dir)[1]


def _count_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inp = Inputs(spark, data_dir)
    return status_history(inp.count_history, inp.sales, inp.terms)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which a store ran low or out of stock: its begin and end, and how deep it went."""
    return low_stock_episodes(_count_history(spark, data_dir)[0])


def counts_outside_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock counts that ``alert_episodes`` leaves out, with the reason."""
    return _count_history(spark, data_dir)[1]


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each service level would have cost in stock and saved in lost sales over the last year, per store."""
    return replay_policies(Inputs(spark, data_dir).panel)


def _best(spark: SparkSession, data_dir: str) -> BestForecasts:
    """Forecasts by each store's best model, kept as tables for as long as the feed stays the same."""
    inp = Inputs(spark, data_dir)
    mark = f"{fingerprint(inp.reports)}_{fingerprint(inp.master)}"
    tables = [f"best_{part}_{mark}" for part in BestForecasts._fields]
    # The forecasts are written last, so that they are there only if the other tables are.
    if not has_table(spark, tables[0]):
        found = best_forecasts(inp.panel, [build_model(name) for name in COMPARED])
        for table, part in reversed(list(zip(tables, found, strict=True))):
            part.write.mode("overwrite").option("path", work_dir(spark, table)).saveAsTable(table)
    return BestForecasts(*[spark.table(table) for table in tables])


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store's next 42 days by the model that did best in its backtest, in a band that held-out demand keeps to."""
    return _best(spark, data_dir).forecasts.select("store", "model", "backtest_wape", "step", "ds", "yhat", "yhat_lower", "yhat_upper")


def best_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest scores of all models that ``best_model_forecast`` chooses from, per store."""
    return _best(spark, data_dir).scores


def best_model_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and models that ``best_model_forecast`` passes over, with the reason; fold is null for the whole history."""
    return _best(spark, data_dir).failures


def _forecast_policies(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inp = Inputs(spark, data_dir)
    return forecast_policies(_best(spark, data_dir).forecasts, seasonal_residual_std(inp.panel), feeds.current_terms(inp.terms))


def forecast_driven_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock judged by policies that are sized from each store's best forecast and its error."""
    positions = feeds.latest_positions(Inputs(spark, data_dir).positions)
    return policies.classify(_forecast_policies(spark, data_dir)[0], positions)


def stores_without_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores that ``forecast_driven_alerts`` leaves out or cannot judge, with the reason."""
    uncounted = policies.alert_diagnostics(forecast_driven_alerts(spark, data_dir)).select("store", F.col("problem").alias("reason"))
    return _forecast_policies(spark, data_dir)[1].unionByName(uncounted)


def _plan(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inp = Inputs(spark, data_dir)
    sized, refused = policies.terms_policies(inp.stats, feeds.current_terms(inp.terms))
    forecast = SeasonalNaive().forecast(inp.panel.select("store", "ds", "y"), ["store"], HORIZON)
    orders, uncounted = plan_orders(forecast, sized, feeds.latest_positions(inp.positions))
    return orders, uncounted.unionByName(refused.select("store", F.lit("invalid_terms").alias("reason")))


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders to place in the next 42 days, with dates and quantities."""
    return _plan(spark, data_dir)[0]


def unplanned_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores that ``replenishment_plan`` leaves out, with the reason."""
    return _plan(spark, data_dir)[1]


def forecast_tree(panel: DataFrame, groups: DataFrame, model: BoostedTrees, horizon: int = HORIZON) -> DataFrame:
    """Forecast stores (store, ds, y), their groups (store, group) and the total with one model, and make them add up.

    Only stores with recent days take part, so that the total means the stores still trading. Each series
    is forecast from its own last day on; all share the dates after the latest one.
    """
    spark = panel.sparkSession
    ensure_checkpoint_dir(spark)
    end = panel.agg(F.max("ds")).first()[0]
    spans = panel.groupBy("store").agg(F.max("ds").alias("last"), F.count(F.lit(1)).alias("n"))
    kept = spans.filter((F.col("n") >= LEAST_DAYS) & (F.datediff(F.lit(end), "last") <= RECENT_DAYS)).select("store")
    typed = kept.join(groups, "store", "left").select("store", F.coalesce("group", F.lit("unknown")).alias("group"))
    stores = panel.join(typed, "store").select("group", "store", "ds", "y").checkpoint()
    summed = lambda *keys: gap_fill(stores.groupBy(*keys, "ds").agg(F.sum("y").alias("y")), list(keys), ["y"])
    every = (
        stores.select(F.lit(2).alias("level"), "group", "store", "ds", "y")
        .unionByName(summed("group").select(F.lit(1).alias("level"), "group", F.lit(-1).cast("long").alias("store"), "ds", "y"))
        .unionByName(summed().select(F.lit(0).alias("level"), F.lit("").alias("group"), F.lit(-1).cast("long").alias("store"), "ds", "y"))
    )
    ahead = model.forecast(every, ["level", "group", "store"], horizon + RECENT_DAYS)
    ahead = ahead.filter(F.datediff("ds", F.lit(end)).between(1, horizon)).select("level", "group", "store", "ds", "yhat").checkpoint()
    return reconcile(
        ahead.filter("level = 2").select(F.col("store").alias("series"), "group", "ds", "yhat"),
        ahead.filter("level = 1").select("group", "ds", "yhat"), ahead.filter("level = 0").select("ds", "yhat"),
    )


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree forecasts of stores, store formats and the network that add up on every date."""
    inp = Inputs(spark, data_dir)
    formats = normalized_store_type(inp.master).withColumnRenamed("store_type", "group")
    found = forecast_tree(inp.panel.select("store", "ds", "y"), formats, BoostedTrees())
    names = F.array(F.lit("total"), F.lit("store_type"), F.lit("store"))
    return found.select(
        F.element_at(names, F.col("level") + 1).alias("level"), F.coalesce("series", "group", F.lit("total")).alias("node"), "ds", "base_yhat", "yhat"
    )


def total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which daily network totals each landing day changed, and from what to what."""
    return revisions.total_revisions(Inputs(spark, data_dir).valid)
