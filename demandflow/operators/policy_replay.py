"""Replay past demand under reorder policies, to see what each service level would have cost and saved."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.functions.normal import z_value
from demandflow.operators.policies import SERVICE_GRID, size_policy
from demandflow.operators.replenishment import trading_day
from demandflow.operators.series import demand_stats, with_last_ds

#: Days before the replay that a policy is sized from.
SIZING_DAYS = 90
_OPEN = "array<struct<due:int,quantity:double>>"


def _replayed_day(state: Column, day: Column, reorder_point: Column, lot: Column, lead_days: int) -> Column:
    """Run one past day and add it to the running figures; only orders still under way are kept."""
    step, orders = day["step"], state["orders"]
    stock, lost, size = trading_day(state["stock"], orders, step, day["y"], reorder_point, lot)
    placed = F.array(F.struct((step + lead_days).alias("due"), size.alias("quantity")))
    under_way = F.filter(orders, lambda o: o["due"] > step)
    return F.struct(
        stock.alias("stock"), F.concat(under_way, F.when(size > 0, placed).otherwise(F.array().cast(_OPEN))).alias("orders"),
        (state["short"] + (lost > 0).cast("long")).alias("short"), (state["lost"] + lost).alias("lost"),
        (state["held"] + stock).alias("held"), (state["placed"] + (size > 0).cast("long")).alias("placed"),
    )


def replay_policies(panel: DataFrame, service_levels: Sequence[float] = SERVICE_GRID, days: int = 365, lead_time: float = 7.0) -> DataFrame:
    """Stock and lost sales of every store over its last ``days`` days, for each service level.

    ``panel`` has one row (store, ds, y) a day without gaps. A policy is sized from the 90 days before the replay and stays as it
    is, so no replayed day influences it. Each store starts with its reorder point and one order quantity in stock.
    Stores with less history, or without sales in those 90 days, have no row. ``fill_rate`` is null if nothing was asked for.

    A store's replay is an array of ``days`` values, folded by one expression; neither stores nor levels depend on each other.
    """
    dated = with_last_ds(panel.select("store", "ds", "y"), ["store"])
    start = F.date_sub("_last_ds", days)
    sized = demand_stats(dated.filter(F.col("ds") <= start).drop("_last_ds"), window=SIZING_DAYS).filter("avg_daily_demand > 0")
    replayed = F.when(F.col("ds") > start, F.struct(F.datediff("ds", start).alias("step"), F.col("y").cast("double").alias("y")))
    past = dated.groupBy("store").agg(F.sort_array(F.collect_list(replayed)).alias("days"), F.count(F.lit(1)).alias("n"))
    grid = F.array(*[F.struct(F.lit(float(p)).alias("service_level"), F.lit(z_value(p)).alias("z")) for p in service_levels])
    levels = sized.select("store", "avg_daily_demand", "demand_std", F.inline(grid))
    policies = size_policy(levels, lead_time=lead_time, z=F.col("z"))
    point, lot = F.col("reorder_point"), F.col("order_quantity")
    begin = F.struct(
        (point + lot).alias("stock"), F.array().cast(_OPEN).alias("orders"), F.lit(0).cast("long").alias("short"),
        F.lit(0.0).alias("lost"), F.lit(0.0).alias("held"), F.lit(0).cast("long").alias("placed"),
    )
    run = F.aggregate("days", begin, lambda state, day: _replayed_day(state, day, point, lot, math.ceil(lead_time)))
    asked = F.aggregate("days", F.lit(0.0), lambda total, day: total + day["y"])
    enough = past.filter(F.col("n") >= days + SIZING_DAYS).drop("n")
    return policies.join(enough, "store").select("store", "service_level", run.alias("run"), asked.alias("asked")).select(
        "store", "service_level", F.col("run.short").alias("stockout_days"), F.col("run.lost").alias("lost_demand"),
        F.when(F.col("asked") > 0, 1 - F.col("run.lost") / F.col("asked")).alias("fill_rate"),
        (F.col("run.held") / days).alias("avg_stock"), F.col("run.placed").alias("n_orders"),
    )
