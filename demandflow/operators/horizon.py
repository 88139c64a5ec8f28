"""The forecast horizon: future dates and the regressors that go with them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.models.base import check_horizon
from demandflow.operators.series import REGRESSORS


def last_dates(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    return panel.groupBy(*keys).agg(F.max("ds").alias("last_ds"))


def future_calendar(panel: DataFrame, horizon: int = 42, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Steps 1..H after each series' own last date."""
    h = check_horizon(horizon)
    return (
        last_dates(panel, keys)
        .select(*keys, "last_ds", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
        .select(*keys, F.col("step").cast("int").alias("step"), F.date_add("last_ds", F.col("step")).alias("ds"))
    )


def plan_rows(calendar: DataFrame) -> DataFrame:
    """Planned regressors per store and date; repeated identical rows count once."""
    return calendar.groupBy("Store", "Date").agg(
        F.first("Promo").alias("Promo"), F.first("SchoolHoliday").alias("SchoolHoliday"), F.first("StateHoliday").alias("StateHoliday")
    )


def future_regressors(future: DataFrame, calendar: DataFrame) -> DataFrame:
    """Planned promotion and holiday flags on every forecast date; ``covered`` is false without a plan row."""
    plan = plan_rows(calendar).select(
        F.col("Store").alias("store"),
        F.col("Date").alias("ds"),
        F.col("Promo").cast("double").alias("promo"),
        F.col("SchoolHoliday").cast("double").alias("school_holiday"),
        F.when(F.col("StateHoliday") == "0", 0.0).otherwise(1.0).alias("state_holiday"),
        F.lit(True).alias("covered"),
    )
    # A calendar of a few compressed MB can hold millions of rows, so it is never gathered for a broadcast.
    out = future.join(plan.hint("merge"), ["store", "ds"], "left")
    return out.select("store", "step", "ds", *REGRESSORS, F.coalesce(F.col("covered"), F.lit(False)).alias("covered"))


def uncovered_stores(regressors: DataFrame) -> DataFrame:
    """Stores with forecast days the plan does not cover, or a null planned value."""
    bad = ~F.col("covered") | F.col("promo").isNull() | F.col("school_holiday").isNull() | F.col("state_holiday").isNull()
    return regressors.filter(bad).groupBy("store").agg(
        F.count(F.lit(1)).alias("n_uncovered"), F.min("ds").alias("first_uncovered_ds")
    )


def replay_regressors(panel: DataFrame, horizon: int = 42, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Each series' last H days of regressors, replayed in order as steps 1..H."""
    h = check_horizon(horizon)
    keys = list(keys)
    part = Window.partitionBy(*keys)
    out = panel.withColumn("_last", F.max("ds").over(part)).withColumn("_first", F.min("ds").over(part))
    start = F.greatest(F.col("_first"), F.date_sub(F.col("_last"), h - 1))
    tail = out.filter(F.col("ds") >= start).withColumn("step", (F.datediff(F.col("ds"), start) + 1).cast("int"))
    return tail.select(*keys, "step", F.date_add(F.col("_last"), F.col("step")).alias("ds"), *REGRESSORS)
