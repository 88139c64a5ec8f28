"""Reorder policies sized from a forecast and its held-out error, in place of recent demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.functions import policy as P
from demandflow.functions.normal import normal_quantile
from demandflow.operators.feeds import TERM_DEFAULTS


def forecast_policies(forecast: DataFrame, fallback_error: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The policy of every forecast store under its current supply terms, and the stores left out with the reason.

    ``forecast`` has a row (store, model, step, yhat, error_std) for each day ahead. Demand over the lead time is the mean of the
    forecast days that the lead time covers, times its length; a lead time past the horizon uses all of them. Where ``error_std`` is
    null, ``fallback_error`` (store, residual_std) takes its place. Stores without terms get the defaults.
    Left out are stores with invalid terms and those whose forecast is 0 throughout.
    """
    known = terms.select("store", *TERM_DEFAULTS, "valid")
    days = forecast.groupBy("store", "model", "error_std").agg(
        F.avg("yhat").alias("avg_daily_demand"),
        F.transform(F.sort_array(F.collect_list(F.struct("step", "yhat"))), lambda d: d["yhat"]).alias("ahead"))
    rows = days.join(known, "store", "left").join(fallback_error.select("store", "residual_std"), "store", "left").select(
        "store", "model", "avg_daily_demand", "ahead", F.coalesce("error_std", "residual_std").alias("error_std"),
        *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in TERM_DEFAULTS.items()], F.coalesce("valid", F.lit(True)).alias("valid"))
    reason = F.when(~F.col("valid"), "invalid_terms").when(F.col("avg_daily_demand") <= 0, "no_demand_ahead")
    rows = rows.withColumn("reason", reason)

    lead = F.col("lead_time_days")
    covered = F.slice("ahead", F.lit(1), F.least(F.ceil(lead), F.size("ahead")).cast("int"))
    daily = F.aggregate(covered, F.lit(0.0), lambda total, y: total + y) / F.size(covered)
    sized = rows.filter("reason is null").withColumn("_daily", daily).withColumns({
        "lead_time_demand": lead * F.col("_daily"),
        "safety_stock": P.safety_stock(normal_quantile(F.col("service_level")), F.col("error_std"), lead, F.col("lead_time_std"), F.col("_daily")),
        "order_quantity": P.order_quantity(F.col("avg_daily_demand"), F.col("ordering_cost"), F.col("holding_cost")),
    }).withColumn("reorder_point", F.col("lead_time_demand") + F.col("safety_stock"))
    return sized.select(
        "store", "model", "avg_daily_demand", "lead_time_demand", "error_std", "safety_stock", "reorder_point", "order_quantity",
        P.overstock_threshold(F.col("reorder_point"), F.col("order_quantity")).alias("overstock_threshold"),
    ), rows.filter("reason is not null").select("store", "reason")
