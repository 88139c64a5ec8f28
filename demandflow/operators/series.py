"""Daily demand series: gap filling, the network total, tails and summary statistics.

A panel holds every series in one long table ``(keys..., ds, y, regressors...)``.
Series identity is data: ``keys`` may be any columns, and ``[]`` means one
series. After curation there is at most one row per series and day, so a
series is bounded by the length of its calendar, never by the data volume;
per-series windows therefore never gather more than one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGRESSORS = ["promo", "school_holiday", "state_holiday"]
PANEL_COLUMNS = ["store", "ds", "y", *REGRESSORS]


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def _ordered(keys: Sequence[str]) -> Window:
    return _window(keys).orderBy("ds")


def gap_fill(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per day from each series' own first to last date; missing days get 0.

    Each row emits itself and the missing days up to the next row of its
    series (``lead`` over the series, then ``explode(sequence(...))``), so the
    fill needs one shuffle by the keys and no join. The output stays
    partitioned by the keys, which later per-series windows reuse.
    """
    w = _ordered(keys)
    nxt = F.lead("ds").over(w)
    filled = df.select(*keys, "ds", *values, nxt.alias("_next")).withColumn(
        "_day", F.explode(F.sequence(F.col("ds"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("ds"))))
    )
    real = F.col("_day") == F.col("ds")
    return filled.select(
        *keys,
        F.col("_day").alias("ds"),
        *[F.when(real, F.coalesce(F.col(v).cast("double"), F.lit(0.0))).otherwise(F.lit(0.0)).alias(v) for v in values],
    )


def demand_panel(curated: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Gap-free daily demand ``y`` with promo, school and state holiday flags as doubles."""
    keys = list(keys)
    base = curated.select(*keys, "ds", F.col("sales").alias("y"), *REGRESSORS)
    return gap_fill(base, keys, ["y", *REGRESSORS])


def total_series(curated: DataFrame) -> DataFrame:
    """Network total per day before gap filling (sum of sales, mean of promo and school
    holiday, max of state holiday), then filled from the first to the last day.

    The daily aggregate is partial before the shuffle; the filled series has
    one row per calendar day.
    """
    daily = curated.groupBy("ds").agg(
        F.sum("sales").alias("y"),
        F.avg("promo").alias("promo"),
        F.avg("school_holiday").alias("school_holiday"),
        F.max("state_holiday").cast("double").alias("state_holiday"),
    )
    return gap_fill(daily, [], ["y", *REGRESSORS])


def series_catalog(curated: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Every series with its first and last date and its number of curated rows."""
    return curated.groupBy(*keys).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count(F.lit(1)).alias("n_rows")
    )


def with_last_ds(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach each series' last date as ``_last_ds``."""
    return panel.withColumn("_last_ds", F.max("ds").over(_window(keys)))


def series_tail(panel: DataFrame, n: int, keys: Sequence[str] = ("store",)) -> DataFrame:
    """The ``n`` latest days of every gap-free series (all of them when shorter)."""
    if n < 1:
        raise ValueError(f"n must be >= 1, got {n}")
    out = with_last_ds(panel, keys)
    return out.filter(F.col("ds") > F.date_sub(F.col("_last_ds"), n)).drop("_last_ds")


def demand_stats(series: DataFrame, keys: Sequence[str] = ("store",), window: int = 90, value: str = "y",
                 with_total: bool = False) -> DataFrame:
    """Mean and sample std of demand over the last ``window`` days, selling days only.

    The window ends at each series' own last date. A row counts when its
    value is > 0; the open flag is not consulted. No selling day gives 0 and 0,
    one selling day gives std 0.

    ``series`` may be the gap-free panel or the sparse curated rows (with
    ``value="sales"``): filled days have demand 0 and never count, and both
    end on the same last date, so the result is equal while the sparse form
    skips the gap-filling expansion. ``with_total`` adds the all-time
    ``total_sales`` from the same pass.
    """
    keys = list(keys)
    recent = with_last_ds(series, keys)
    sel = F.when((F.col("ds") > F.date_sub(F.col("_last_ds"), window)) & (F.col(value) > 0), F.col(value))
    aggs = [
        F.coalesce(F.avg(sel), F.lit(0.0)).alias("avg_daily_demand"),
        F.coalesce(F.stddev_samp(sel), F.lit(0.0)).alias("demand_std"),
        F.count(sel).alias("n_selling_days"),
    ]
    if with_total:
        aggs.append(F.sum(value).alias("total_sales"))
    return recent.groupBy(*keys).agg(*aggs)


def validate_history(valid: DataFrame) -> DataFrame:
    """Per store, whether its valid reports can train a forecast.

    ``too_short`` below two distinct dates, ``duplicate_dates`` when a date has
    more than one report, else ``ok``. Counting runs per (store, date) first,
    so a store with many reports a day is reduced before the per-store step.
    """
    per_day = valid.groupBy("Store", "ds").agg(F.count_distinct("report_id").alias("_n"))
    per_store = per_day.groupBy("Store").agg(F.sum("_n").alias("n_reports"), F.count(F.lit(1)).alias("n_dates"))
    verdict = (
        F.when(F.col("n_dates") < 2, "too_short")
        .when(F.col("n_reports") > F.col("n_dates"), "duplicate_dates")
        .otherwise("ok")
    )
    return per_store.select(
        F.col("Store").alias("store"), F.col("n_reports").cast("long"), F.col("n_dates").cast("long"), verdict.alias("verdict")
    )


def data_completeness(curated: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Per series, days missing inside its own span and the longest run of them."""
    keys = list(keys)
    gap = F.datediff(F.lead("ds").over(_ordered(keys)), F.col("ds")) - 1
    return (
        curated.select(*keys, "ds", gap.alias("_gap"))
        .groupBy(*keys)
        .agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count(F.lit(1)).alias("n_rows"),
             F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"))
        .withColumn("n_missing", (F.datediff("last_ds", "first_ds") + 1 - F.col("n_rows")).cast("long"))
        .select(*keys, "first_ds", "last_ds", "n_rows", "n_missing", "longest_gap")
    )


def weekday_profile(curated: DataFrame) -> DataFrame:
    """Mean sales per sent weekday 1..7, closed days included; 0 for an absent weekday."""
    means = curated.filter(F.col("day_of_week").between(1, 7)).groupBy("day_of_week").agg(F.avg("sales").alias("avg_sales"))
    days = curated.sparkSession.range(1, 8).select(F.col("id").cast("tinyint").alias("day_of_week"))
    return days.join(F.broadcast(means), "day_of_week", "left").select(
        "day_of_week", F.coalesce(F.col("avg_sales"), F.lit(0.0)).alias("avg_sales")
    )


def top_series(curated: DataFrame, n: int = 50, keys: Sequence[str] = ("store",)) -> DataFrame:
    """The ``n`` series with the largest total sales, ties broken by the smaller key.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n merged on one
    task, so only ``n`` rows per partition ever move; ranks are then numbered
    over those ``n`` rows.
    """
    keys = list(keys)
    order = [F.col("total_sales").desc(), *[F.col(k).asc() for k in keys]]
    totals = curated.groupBy(*keys).agg(F.sum("sales").alias("total_sales"))
    top = totals.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(*keys, "total_sales", "rank")


def demand_trend(panel: DataFrame, keys: Sequence[str] = ("store",), days: int = 30) -> DataFrame:
    """Trailing mean of ``y`` over the current and up to ``days - 1`` earlier rows."""
    w = _ordered(keys).rowsBetween(-(days - 1), 0)
    return panel.select(*keys, "ds", "y", F.avg("y").over(w).alias(f"trend_{days}"))
