"""Orders to place over the forecast horizon, found by running each store's stock forward day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER = "struct<step:int,due:int,quantity:double,stock:double>"


def _total(orders: Column, counts) -> Column:
    return F.aggregate(orders, F.lit(0.0), lambda total, o: total + F.when(counts(o), o["quantity"]).otherwise(0.0))


def _order_size(position: Column, reorder_point: Column, lot: Column) -> Column:
    """The smallest number of whole lots that lifts the position above the reorder point; the shortfall if lots are 0."""
    short = reorder_point - position
    lots = F.floor(short / F.when(lot > 0, lot)) + 1
    # Division may round a lot away just at the reorder point.
    enough = F.when(position + lots * lot > reorder_point, lots).otherwise(lots + 1)
    return F.when(short < 0, 0.0).when(lot > 0, enough * lot).otherwise(short)


def trading_day(stock: Column, orders: Column, step: Column, demand: Column, reorder_point: Column, lot: Column) -> tuple[Column, Column, Column]:
    """One day of a store: orders due arrive, then demand is served as far as stock lasts.

    Returns the stock left, the demand lost, and the size of the order to place that evening (0 for none).
    """
    there = stock + _total(orders, lambda o: o["due"] == step)
    left = F.greatest(there - demand, F.lit(0.0))
    size = _order_size(left + _total(orders, lambda o: o["due"] > step), reorder_point, lot)
    return left, F.greatest(demand - there, F.lit(0.0)), size


def _day(state: Column, day: Column, reorder_point: Column, lot: Column, lead_days: Column) -> Column:
    """Run one planned day and add its order, if any, to those of the days before."""
    step, orders = day["step"], state["orders"]
    stock, _, size = trading_day(state["stock"], orders, step, day["yhat"], reorder_point, lot)
    placed = F.struct(step.alias("step"), (step + lead_days).alias("due"), size.alias("quantity"), stock.alias("stock"))
    none = F.array().cast(f"array<{_ORDER}>")
    return F.struct(stock.alias("stock"), F.concat(orders, F.when(size > 0, F.array(placed)).otherwise(none)).alias("orders"))


def replenishment_plan(forecast: DataFrame, policies: DataFrame, positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The orders that keep every store at its reorder policy, and the stores left out with the reason.

    ``forecast`` has one row (store, step, ds, yhat) for each day ahead. A day's steps are: orders due arrive, the forecast
    is taken off the stock, which stops at 0, and if stock and open orders are at the reorder point or
    below, one order is placed, due after the lead time in whole days. Each row is one order with the day it is placed and due, its
    quantity and the stock left that evening. Stores without a valid latest count are left out.

    A store's horizon is a short array, folded by one expression, so stores are independent and never leave the JVM.
    """
    days = forecast.groupBy("store").agg(
        F.sort_array(F.collect_list(F.struct("step", "yhat"))).alias("days"), F.min(F.date_sub("ds", F.col("step"))).alias("last_ds")
    )
    counted = positions.select("store", "on_hand", F.col("valid").alias("count_valid"))
    known = policies.select("store", "reorder_point", "order_quantity", "lead_time_days").join(counted, "store", "left")
    usable = F.coalesce(F.col("count_valid"), F.lit(False))
    start = F.struct(F.col("on_hand").alias("stock"), F.array().cast(f"array<{_ORDER}>").alias("orders"))
    lead = F.ceil("lead_time_days").cast("int")
    run = F.aggregate("days", start, lambda state, day: _day(state, day, F.col("reorder_point"), F.col("order_quantity"), lead))
    orders = known.filter(usable).join(days, "store").select("store", "last_ds", F.explode(run["orders"]).alias("o"))
    plan = orders.select(
        "store", F.date_add("last_ds", F.col("o.step")).alias("order_ds"), F.date_add("last_ds", F.col("o.due")).alias("arrival_ds"),
        "o.quantity", "o.stock",
    )
    problem = F.when(F.col("count_valid").isNull(), "missing_count").otherwise("invalid_count")
    return plan, known.filter(~usable).select("store", problem.alias("reason"))
