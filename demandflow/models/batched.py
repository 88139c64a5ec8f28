"""Models that fit many series at once on executors, with NumPy arrays that hold one series per row.

Spark gathers each series into one row and deals the rows out by key. A task then fits them in batches of
``TOGETHER``, so the cost of a fit is its arithmetic, not the calls around it. A batch that fails is
halved until the series at fault stands alone; it becomes a diagnostics row and stops no other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandflow.models.base import check_horizon
from demandflow.models.grouped import GroupedModel
from demandflow.session import ship_package

#: Series handed to a model at once. A few fits need many more steps than most; the more series, the less those few run alone.
#: Three years of demand of 4000 series take 35 MB.
TOGETHER = 4000


class History(NamedTuple):
    """One series: days since its first date, demand, regressors (a row per day) and those of the days ahead."""

    day: np.ndarray
    y: np.ndarray
    x: np.ndarray
    ahead: np.ndarray


#: Takes several series and the horizon; returns forecasts and their standard errors, a row per series.
BatchFit = Callable[[Sequence[History], int], tuple[np.ndarray, np.ndarray]]


def _fit_apart(fit: BatchFit, series: Sequence[History], h: int) -> list[tuple]:
    """Forecast, standard error and failure of each series."""
    try:
        yhat, spread = fit(series, h)
        if not (np.isfinite(yhat).all() and np.isfinite(spread).all()):
            raise ValueError("fit produced non-finite or missing forecasts")
        return [(y, s, None) for y, s in zip(yhat, spread, strict=True)]
    except Exception as err:  # one failing series must not stop the others
        if len(series) == 1:
            return [(None, None, f"{type(err).__name__}: {err}")]
        half = len(series) // 2
        return _fit_apart(fit, series[:half], h) + _fit_apart(fit, series[half:], h)


def _lists(column: pa.Array) -> list[np.ndarray]:
    """A column of lists as one array per row."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.split(values, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))[:-1])


class BatchedModel(GroupedModel):
    """Wrap a function that fits many series at once as a model over all series, with an interval of the given level."""

    def __init__(self, name: str, fit: BatchFit, *, min_rows: int = 2, regressors: Sequence[str] = (), level: float = 0.95):
        super().__init__(name, fit, min_rows=min_rows, regressors=regressors)
        self.level = level

    def _series(self, train: DataFrame, keys: list[str], h: int, future: DataFrame | None) -> DataFrame:
        """One row per series: its last date, and its days, demand and regressors as arrays in date order."""
        regs = [F.col(r).cast("double").alias(r) for r in self.regressors]
        rows = train.select(*keys, F.lit(None).cast("int").alias("_step"), "ds", F.col("y").cast("double").alias("y"), *regs)
        if future is not None and regs:
            none = F.lit(None)
            rows = rows.unionByName(future.filter(F.col("step").between(1, h)).select(
                *keys, F.col("step").cast("int").alias("_step"), none.cast("date").alias("ds"), none.cast("double").alias("y"), *regs))
        if keys:
            # A few MB of history keep a core busy for minutes, so the number of tasks must not follow the bytes.
            spark = train.sparkSession
            tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
            rows = rows.repartition(tasks, *keys)
        past = F.col("_step").isNull()
        found = rows.groupBy(*keys).agg(
            F.min("ds").alias("_first"), F.max("ds").alias("_last"),
            F.sort_array(F.collect_list(F.when(past, F.struct("ds", "y", *self.regressors)))).alias("_past"),
            F.sort_array(F.collect_list(F.when(~past, F.struct("_step", *self.regressors)))).alias("_ahead"))
        flags = lambda days: F.flatten(F.transform(days, lambda d: F.array(*[d[r] for r in self.regressors]).cast("array<double>")))
        return found.filter(F.size("_past") > 0).select(
            *keys, "_last", F.transform("_past", lambda d: F.datediff(d["ds"], F.col("_first"))).alias("_day"),
            F.transform("_past", lambda d: d["y"]).alias("_y"), flags("_past").alias("_x"), flags("_ahead").alias("_future"))

    def _fitted(self, train: DataFrame, keys: Sequence[str], horizon: int, future: DataFrame | None) -> DataFrame:
        """Forecasts (keys..., step, ds, yhat, spread, error); a series that failed has one row, with the error."""
        h, keys = check_horizon(horizon), list(keys)
        ship_package(train.sparkSession)
        series = self._series(train, keys, h, future)
        fit, min_rows, k = self._fit, self.min_rows, len(self.regressors)
        numbers = T.ArrayType(T.DoubleType())
        schema = T.StructType([*[series.schema[c] for c in keys], series.schema["_last"], T.StructField("yhat", numbers),
                               T.StructField("spread", numbers), T.StructField("error", T.StringType())])

        def checked(some: Sequence[History], steps: int) -> tuple[np.ndarray, np.ndarray]:
            for one in some:
                if len(one.y) < min_rows:
                    raise ValueError(f"needs {min_rows} rows, has {len(one.y)}")
                if k and (len(one.ahead) != steps or np.isnan(one.ahead).any()):
                    raise ValueError(f"future regressors do not cover all {steps} steps")
            return fit(some, steps)

        def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, TOGETHER):
                    rows = batch.slice(start, TOGETHER)
                    day, y, x, ahead = (_lists(rows.column(c)) for c in ("_day", "_y", "_x", "_future"))
                    some = [History(d, v, f.reshape(len(v), k), a.reshape(-1, k) if k else a) for d, v, f, a in zip(day, y, x, ahead, strict=True)]
                    yhat, spread, error = zip(*_fit_apart(checked, some, h), strict=True)
                    kind = pa.list_(pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [*[rows.column(c) for c in (*keys, "_last")], pa.array(yhat, kind), pa.array(spread, kind), pa.array(error, pa.string())],
                        names=schema.names)

        found = series.mapInArrow(fit_batches, schema)
        steps = found.select(*keys, "_last", "error", F.posexplode_outer(F.arrays_zip("yhat", "spread")).alias("_i", "_at"))
        step = F.coalesce(F.col("_i") + 1, F.lit(0))
        return steps.select(*keys, step.alias("step"), F.date_add("_last", step).alias("ds"), "_at.yhat", "_at.spread", "error")

    def _bounded(self, level: Column | float) -> list[Column]:
        """Forecast and interval, floored at 0, for a number of standard errors."""
        half = F.lit(level) * F.col("spread")
        return [F.greatest(value, F.lit(0.0)).alias(name) for name, value in
                [("yhat", F.col("yhat")), ("yhat_lower", F.col("yhat") - half), ("yhat_upper", F.col("yhat") + half)]]

    def _run(self, train: DataFrame, keys: Sequence[str], horizon: int, future: DataFrame | None) -> DataFrame:
        return self._fitted(train, keys, horizon, future).select(*keys, "step", "ds", *self._bounded(_errors_wide(self.level)), "error")

    def forecast_levels(self, train: DataFrame, keys: Sequence[str], horizon: int, levels: Sequence[float], future: DataFrame | None = None) -> DataFrame:
        """Forecasts with an interval of each level (``interval_level``), from one fit."""
        wide = F.array(*[F.struct(F.lit(float(p)).alias("interval_level"), F.lit(_errors_wide(p)).alias("_wide")) for p in levels])
        fitted = self._fitted(train, keys, horizon, future).filter("error is null").select("*", F.inline(wide))
        return fitted.select(*keys, "interval_level", "step", "ds", *self._bounded(F.col("_wide")))


def _errors_wide(level: float) -> float:
    """Half the width of a normal interval of that level, in standard errors."""
    return NormalDist().inv_cdf(0.5 + level / 2)
