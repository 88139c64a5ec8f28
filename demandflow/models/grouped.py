"""Models fitted one series at a time on executors, by a function of pandas frames.

Spark shuffles the training panel by the series keys, and each group (one
series, at most one row per day) is fitted with NumPy inside the task, so
fits run in parallel across the cluster and nothing passes through the
driver. Rows travel as Arrow tables; only what the fit itself reads becomes pandas, as
each pandas call costs more than most fits of so few rows. A fit that fails, or returns non-finite values, becomes a
diagnostics row instead of stopping the other series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandflow.models.base import ForecastModel, check_horizon, forecast_frame
from demandflow.session import ensure_checkpoint_dir, ship_package

#: What a fit returns.
FITTED = {"step": pa.int32(), "ds": pa.date32(), "yhat": pa.float64(), "yhat_lower": pa.float64(), "yhat_upper": pa.float64()}
FitFunction = Callable[[pd.DataFrame, pd.DataFrame | None, int], pd.DataFrame]


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _output_schema(fields: list[T.StructField]) -> T.StructType:
    return T.StructType([
        *fields,
        T.StructField("step", T.IntegerType()),
        T.StructField("ds", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ])


class GroupedModel(ForecastModel):
    """Wrap a per-series function ``fit(history, future, horizon)`` as a model over all series.

    ``history`` holds one series sorted by ``ds`` (columns ``ds, y`` and any
    regressors); ``future`` holds its future regressors by ``step`` or is
    ``None``. The function returns ``step, ds, yhat, yhat_lower, yhat_upper``.
    """

    def __init__(self, name: str, fit: FitFunction, *, min_rows: int = 2, regressors: Sequence[str] = ()):
        self._name = name
        self._fit = fit
        self.min_rows = min_rows
        self.regressors = list(regressors)
        self._last: DataFrame | None = None

    @property
    def name(self) -> str:
        return self._name

    def _run(self, train: DataFrame, keys: Sequence[str], horizon: int, future: DataFrame | None) -> DataFrame:
        h = check_horizon(horizon)
        ship_package(train.sparkSession)
        keys = list(keys)
        group_keys = keys or []
        cols = [*group_keys, "ds", "y", *self.regressors]
        hist = train.select(*cols)
        if not group_keys:
            hist = hist.withColumn("_series", F.lit(0))
            group_keys = ["_series"]
        schema = _output_schema(_key_fields(hist, group_keys))
        fit, min_rows, regs = self._fit, self.min_rows, self.regressors

        def one_series(key: tuple[pa.Scalar, ...], rows: pa.Table, fut: pd.DataFrame | None) -> pa.Table:
            rows = rows.select(["ds", "y", *regs]).sort_by("ds")
            try:
                if len(rows) < min_rows:
                    raise ValueError(f"needs {min_rows} rows, has {len(rows)}")
                if fut is not None:
                    fut = fut.rename(columns={f"_future_{r}": r for r in regs}).sort_values("step")
                    fut = fut[fut["step"].between(1, h)].reset_index(drop=True)
                if regs and (fut is None or len(fut) != h or fut[regs].isna().to_numpy().any()):
                    raise ValueError(f"future regressors do not cover all {h} steps")
                out = fit(rows.to_pandas(), fut, h)
                found = [pa.Array.from_pandas(out[c], type=kind, safe=False) for c, kind in FITTED.items()]
                if len(out) != h or not all(np.isfinite(c.to_numpy(zero_copy_only=False)).all() for c in found[2:]):
                    raise ValueError("fit produced non-finite or missing forecasts")
                error = None
            except Exception as err:  # one failing series must not stop the others
                found = [pa.array([v], kind) for v, kind in zip([0, rows["ds"][-1].as_py(), None, None, None], FITTED.values(), strict=True)]
                error = f"{type(err).__name__}: {err}"
            n = len(found[0])
            return pa.table([*[pa.repeat(k, n) for k in key], *found, pa.repeat(pa.scalar(error, pa.string()), n)], names=schema.names)

        if future is None:
            result = hist.groupBy(*group_keys).applyInArrow(lambda key, rows: one_series(key, rows, None), schema)
        else:
            # Future regressors travel under their own names: the two sides of a cogroup
            # must not share column names beyond the keys.
            fut = future.select(*keys, "step", *[F.col(r).alias(f"_future_{r}") for r in self.regressors])
            if "_series" in group_keys:
                fut = fut.withColumn("_series", F.lit(0))

            def paired(key: tuple[pa.Scalar, ...], rows: pa.Table, told: pa.Table) -> pa.Table:
                if not len(rows):  # planned days of a series without history
                    kinds = [*[k.type for k in key], *FITTED.values(), pa.string()]
                    return pa.table([pa.array([], kind) for kind in kinds], names=schema.names)
                return one_series(key, rows, told.to_pandas())

            result = hist.groupBy(*group_keys).cogroup(fut.groupBy(*group_keys)).applyInArrow(paired, schema)
        if "_series" in group_keys and not keys:
            result = result.drop("_series")
        return result

    def forecast(self, train: DataFrame, keys: Sequence[str], horizon: int, future: DataFrame | None = None) -> DataFrame:
        result = self._run(train, keys, horizon, future)
        self._last = result.filter(F.col("error").isNotNull()).select(*keys, "error")
        return forecast_frame(result.filter(F.col("error").isNull()), keys, self.name)

    def forecast_all(self, train: DataFrame, keys: Sequence[str], horizon: int, future: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        ensure_checkpoint_dir(train.sparkSession)
        fitted = self._run(train, keys, horizon, future).checkpoint()
        return forecast_frame(fitted.filter("error is null"), keys, self.name), fitted.filter("error is not null").select(*keys, "error")

    def diagnostics(self) -> DataFrame | None:
        return self._last


def future_dates(history: pd.DataFrame, horizon: int) -> pd.DataFrame:
    steps = np.arange(1, horizon + 1, dtype="int32")
    return pd.DataFrame({"step": steps, "ds": (np.datetime64(history["ds"].iloc[-1], "D") + steps).tolist()})
