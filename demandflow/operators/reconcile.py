"""Make forecasts of series, their groups and the total add up.

The adjusted values are those that add up and lie closest to the forecasts, with each squared
change weighed by one over the forecast. Inside a group every series then
changes by the same factor, so the solution follows from a few sums:
with ``S`` the sum of a group's series and ``G`` and ``T`` the forecasts of the group and the total,

    K = sum over groups of S * G / (S + G)
    factor of a group = 3 T / (T + K) * G / (S + G)

Nothing is inverted or gathered, whatever the number of series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(series: DataFrame, groups: DataFrame, total: DataFrame) -> DataFrame:
    """Adjusted forecasts of all three levels (level, group, series, ds, base_yhat, yhat).

    Inputs are non-negative forecasts: ``series`` (series, group, ds, yhat), ``groups`` (group, ds, yhat)
    and ``total`` (ds, yhat). ``level`` is 0 for the total, 1 for groups and 2 for series. A forecast of 0
    stays 0, and so does all below it. Forecasts that add up already stay as they are.
    """
    sums = series.groupBy("group", "ds").agg(F.sum("yhat").alias("below"))
    held = groups.join(sums, ["group", "ds"], "left").withColumn("below", F.coalesce("below", F.lit(0.0)))
    share = F.when((F.col("yhat") > 0) & (F.col("below") > 0), F.col("yhat") / (F.col("yhat") + F.col("below"))).otherwise(0.0)
    held = held.withColumn("share", share)
    middle = held.groupBy("ds").agg(F.sum(F.col("share") * F.col("below")).alias("middle"))
    scale = total.join(middle, "ds", "left").select(
        "ds", F.col("yhat").alias("total"), F.coalesce("middle", F.lit(0.0)).alias("middle"),
        F.when(F.col("yhat") > 0, 3 * F.col("yhat") / (F.col("yhat") + F.coalesce("middle", F.lit(0.0)))).otherwise(0.0).alias("scale"),
    )
    factors = held.join(scale, "ds").select("group", "ds", "yhat", "below", (F.col("scale") * F.col("share")).alias("factor"))
    none = F.lit(None).cast("string")
    top = scale.select(
        F.lit(0).alias("level"), none.alias("group"), none.alias("series"), "ds", F.col("total").alias("base_yhat"),
        (F.col("scale") * F.col("middle")).alias("yhat"),
    )
    grouped = factors.select(
        F.lit(1).alias("level"), "group", none.alias("series"), "ds", F.col("yhat").alias("base_yhat"), (F.col("factor") * F.col("below")).alias("yhat")
    )
    single = series.join(factors.select("group", "ds", "factor"), ["group", "ds"]).select(
        F.lit(2).alias("level"), "group", F.col("series").cast("string").alias("series"), "ds", F.col("yhat").alias("base_yhat"),
        (F.col("factor") * F.col("yhat")).alias("yhat"),
    )
    return top.unionByName(grouped).unionByName(single)
