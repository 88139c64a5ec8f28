"""Reports over curated sales and the report feed: roll-ups, lifts, anomalies and audits.

Skewed keys are reduced before they meet: audits count per (store, date)
first, and quantiles and distinct counts use mergeable sketches
(``percentile_approx``, ``approx_count_distinct``) that combine partially on
each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions.dates import MICROS_PER_DAY, hours_since_midnight_utc, iso_year, month_label
from demandflow.functions.metrics import accuracy_aggs
from demandflow.operators.curate import distinct_reports


def sales_rollup(curated: DataFrame) -> DataFrame:
    """Monthly sales by store format and assortment, with subtotals per format, per month and overall."""
    g = curated.withColumn("month", month_label(F.col("ds"))).rollup("month", "store_type", "assortment").agg(
        F.sum("sales").alias("sales"),
        F.sum("customers").alias("customers"),
        F.count(F.lit(1)).alias("store_days"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return g.select("month", "store_type", "assortment", level.cast("int").alias("grouping_level"), "sales", "customers", "store_days")


def promo_lift(curated: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Mean sales on promotion days against other selling days, per series."""
    keys = list(keys)
    selling = curated.filter((F.col("open") == 1) & (F.col("sales") > 0))
    promo = F.col("promo") == 1
    other = F.col("promo") == 0
    out = selling.groupBy(*keys).agg(
        F.count(F.when(promo, 1)).alias("n_promo_days"),
        F.count(F.when(other, 1)).alias("n_other_days"),
        F.avg(F.when(promo, F.col("sales"))).alias("avg_promo"),
        F.avg(F.when(other, F.col("sales"))).alias("avg_other"),
    )
    lift = F.when(F.col("avg_promo").isNotNull() & F.col("avg_other").isNotNull() & (F.col("avg_other") != 0),
                  F.lit(100.0) * (F.col("avg_promo") / F.col("avg_other") - 1))
    return out.withColumn("lift_pct", lift)


def demand_anomalies(curated: DataFrame, keys: Sequence[str] = ("store",), window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Open days whose sales stray more than ``threshold`` sample stds from the previous ``window`` open days."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("ds").rowsBetween(-window, -1)
    rows = curated.filter(F.col("open") == 1).select(
        *keys, "ds", "sales",
        F.count("sales").over(w).alias("_k"), F.avg("sales").over(w).alias("baseline_mean"),
        F.stddev_samp("sales").over(w).alias("baseline_std"),
    )
    flagged = rows.filter(
        (F.col("_k") == window) & (F.col("baseline_std") > 0)
        & (F.abs(F.col("sales") - F.col("baseline_mean")) > F.lit(threshold) * F.col("baseline_std"))
    )
    return flagged.select(
        *keys, "ds", "sales", "baseline_mean", "baseline_std",
        ((F.col("sales") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z_score"),
    )


def yoy_weekly_growth(curated: DataFrame, year: int = 2024, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Weekly sales of an ISO year against the same ISO week of the year before, in one aggregate."""
    keys = list(keys)
    rows = curated.select(*keys, "sales", iso_year(F.col("ds")).alias("_y"), F.weekofyear("ds").alias("iso_week"))
    rows = rows.filter(F.col("_y").isin(year, year - 1))
    cur, prior = F.col("_y") == year, F.col("_y") == year - 1
    out = rows.groupBy(*keys, "iso_week").agg(
        F.count(F.when(cur, 1)).alias("_n"),
        F.sum(F.when(cur, F.col("sales"))).alias("sales"),
        F.sum(F.when(prior, F.col("sales"))).alias("sales_prior"),
    ).filter(F.col("_n") > 0)
    growth = F.when(F.col("sales_prior") != 0, F.lit(100.0) * (F.col("sales") - F.col("sales_prior")) / F.col("sales_prior"))
    return out.select(*keys, F.col("iso_week").cast("int"), "sales", "sales_prior", growth.alias("growth_pct"))


def late_report_audit(valid: DataFrame) -> DataFrame:
    """Per business month: reports, late reports, store days and restated store days.

    A report is late when it arrives at or after midnight UTC two days after
    its business date. A store day is restated when its reports carry more
    than one distinct sales figure.
    """
    reports = distinct_reports(valid)
    late = F.unix_micros("sent_at") >= (F.unix_date("ds").cast("long") + 2) * F.lit(MICROS_PER_DAY)
    per_day = reports.groupBy("Store", "ds").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(late, 1)).alias("_late"), F.count_distinct("Sales").alias("_values")
    )
    return per_day.groupBy(month_label(F.col("ds")).alias("month")).agg(
        F.sum("_n").cast("long").alias("n_reports"),
        F.sum("_late").cast("long").alias("n_late"),
        F.count(F.lit(1)).alias("n_store_days"),
        F.count(F.when(F.col("_values") > 1, 1)).alias("n_restated"),
    )


def demand_quantiles(curated: DataFrame, keys: Sequence[str] = ("store",), accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily sales on selling days."""
    keys = list(keys)
    selling = curated.filter((F.col("open") == 1) & (F.col("sales") > 0))
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    out = selling.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_days"), q.alias("_q"))
    return out.select(*keys, "n_days", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def report_latency_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivery delay of reports per business month: approximate median and 95th percentile, exact maximum."""
    reports = distinct_reports(valid).select(
        month_label(F.col("ds")).alias("month"), hours_since_midnight_utc(F.col("sent_at"), F.col("ds")).alias("_h")
    )
    q = F.percentile_approx("_h", [0.5, 0.95], accuracy)
    out = reports.groupBy("month").agg(F.count(F.lit(1)).alias("n_reports"), q.alias("_q"), F.max("_h").alias("max_hours"))
    return out.select("month", "n_reports", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"), "max_hours")


def approx_distinct_stores_daily(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stores per business date (HyperLogLog++)."""
    return valid.groupBy("ds").agg(F.approx_count_distinct("Store", rsd).cast("long").alias("n_stores"))


def normalized_store_type(master: DataFrame) -> DataFrame:
    """Store format trimmed and lower-cased; a missing value becomes ``unknown``."""
    return master.select(F.col("Store").alias("store"), F.coalesce(F.lower(F.trim(F.col("StoreType"))), F.lit("unknown")).alias("store_type"))


def accuracy_by_store_type(predictions: DataFrame, master: DataFrame) -> DataFrame:
    """Backtest accuracy pooled per store format; stores without a format count as ``unknown``."""
    types = normalized_store_type(master)
    rows = predictions.join(types, "store", "left").withColumn("store_type", F.coalesce(F.col("store_type"), F.lit("unknown")))
    return rows.groupBy("store_type").agg(F.count_distinct("store").alias("n_stores"), *accuracy_aggs()).select(
        "store_type", "n_stores", "mae", "rmse", "mape", "smape", "wape", "bias", "bias_pct", "n"
    )


def stockout_horizon(forecast: DataFrame, positions: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Days until cumulative forecast demand reaches the latest valid count, and that date."""
    keys = list(keys)
    pos = positions.filter(F.col("valid")).select(*keys, "on_hand")
    w = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    rows = forecast.join(pos, keys).withColumn("_cum", F.sum("yhat").over(w))
    reached = F.col("_cum") >= F.col("on_hand")
    out = rows.groupBy(*keys, "on_hand").agg(
        F.min(F.when(reached, F.col("step"))).alias("_step"),
        F.min(F.when(reached, F.col("ds"))).alias("_ds"),
    )
    days = F.when(F.col("on_hand") == 0, F.lit(0)).otherwise(F.col("_step"))
    return out.select(
        *keys, "on_hand", days.cast("int").alias("days_to_stockout"),
        F.when(F.col("on_hand") == 0, F.lit(None).cast("date")).otherwise(F.col("_ds")).alias("stockout_date"),
    )


def network_kpis(total: DataFrame, store_totals: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row of headline figures, combined from one-row aggregates by a union rather than a join.

    ``store_totals`` has one row per store with its all-time ``total_sales``,
    so it gives both the store count and the network's total demand.
    """
    a = total.agg(F.coalesce(F.avg(F.when(F.col("y") > 0, F.col("y"))), F.lit(0.0)).alias("avg_daily_demand"))
    b = store_totals.agg(F.sum("total_sales").alias("total_demand"), F.count(F.lit(1)).alias("n_stores"))
    c = alerts.agg(
        F.count(F.when(F.col("status").isin("stockout", "at_risk"), 1)).alias("n_alerting"),
        F.max("reorder_point").alias("max_reorder_point"),
        F.lit(True).alias("_c"),
    )
    u = a.unionByName(b, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
    return u.agg(
        F.max("total_demand").alias("total_demand"),
        F.max("avg_daily_demand").alias("avg_daily_demand"),
        F.max("n_stores").cast("long").alias("n_stores"),
        F.max("n_alerting").cast("long").alias("n_alerting"),
        F.max("max_reorder_point").alias("max_reorder_point"),
    )
