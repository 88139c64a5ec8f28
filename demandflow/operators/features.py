"""Model features of every series row: lags, trailing means and the calendar.

Frames count rows, which equal days on the gap-free panel. All windows share
one partitioning and ordering, so Spark evaluates them in one sort of each
series with no extra shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.operators.series import REGRESSORS

LAGS = [1, 7, 14, 28]
ROLLING = [7, 14, 28]
CALENDAR = ["dow", "month", "day", "doy", "week", "is_weekend"]
LAG_COLUMNS = [f"lag_{k}" for k in LAGS]
ROLL_COLUMNS = [f"roll_{w}" for w in ROLLING]
FEATURES = [*CALENDAR, *LAG_COLUMNS, *ROLL_COLUMNS]
MIN_TRAINING_ROWS = 30


def _w(keys: Sequence[str]) -> Window:
    return (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("ds")


def lag_columns(keys: Sequence[str], lags: Sequence[int] = LAGS, value: str = "y") -> list[Column]:
    """``lag_k``: the value ``k`` rows earlier in the same series, NULL when absent."""
    w = _w(keys)
    return [F.lag(value, k).over(w).alias(f"lag_{k}") for k in lags]


def with_rolling(rows: DataFrame, keys: Sequence[str], windows: Sequence[int] = ROLLING, value: str = "y") -> DataFrame:
    """Add ``roll_w``: mean of the ``w`` rows before this one, NULL until ``w`` rows exist.

    All windows are put together from sums over their greatest common divisor, so no row is added up anew for each of them.
    """
    w, block = _w(keys), math.gcd(*windows)
    before = w.rowsBetween(-block, -1)
    summed = rows.withColumn("_block", F.when(F.count(value).over(before) == block, F.sum(value).over(before)))
    earlier = lambda k: F.lag("_block", k).over(w) if k else F.col("_block")
    means = {f"roll_{n}": reduce(Column.__add__, map(earlier, range(0, n, block))) / n for n in windows}
    return summed.withColumns(means).drop("_block")


def calendar_columns(ds: str | Column = "ds") -> list[Column]:
    """Weekday (Monday 0), month, day of month, day of year, ISO week and a weekend flag."""
    d = F.col(ds) if isinstance(ds, str) else ds
    return [
        F.weekday(d).cast("int").alias("dow"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.dayofyear(d).cast("int").alias("doy"),
        F.weekofyear(d).cast("int").alias("week"),
        F.when(F.weekday(d) >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
    ]


def lag_features(panel: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    return panel.select(*keys, "ds", "y", *lag_columns(keys))


def rolling_features(panel: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    return with_rolling(panel.select(*keys, "ds", "y"), keys)


def calendar_features(panel: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    return panel.select(*keys, "ds", *calendar_columns())


def feature_table(panel: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Calendar, lag and rolling features plus the regressors, in one pass over each series."""
    rows = with_rolling(panel.select(*keys, "ds", "y", *REGRESSORS, *lag_columns(keys)), keys)
    return rows.select(*keys, "ds", "y", *calendar_columns(), *LAG_COLUMNS, *ROLL_COLUMNS, *REGRESSORS)


def training_rows(features: DataFrame, keys: Sequence[str] = ("store",), min_rows: int = MIN_TRAINING_ROWS,
                  regressors: Sequence[str] = REGRESSORS) -> DataFrame:
    """Rows a boosted-tree model may train on: series of ``min_rows``+ rows, no NULL feature."""
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    counted = features.withColumn("_n", F.count(F.lit(1)).over(part))
    cols = [*FEATURES, *regressors]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return counted.filter((F.col("_n") >= min_rows) & complete).drop("_n")


def seasonal_residual_std(panel: DataFrame, keys: Sequence[str] = ("store",), season: int = 7) -> DataFrame:
    """Sample std of ``y - y[season rows earlier]`` per series; 0 with fewer than two differences."""
    keys = list(keys)
    d = F.col("y") - F.lag("y", season).over(_w(keys))
    return (
        panel.select(*keys, d.alias("_d"))
        .groupBy(*keys)
        .agg(F.coalesce(F.stddev_samp("_d"), F.lit(0.0)).alias("residual_std"), F.count("_d").alias("n_differences"))
    )
