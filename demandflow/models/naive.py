"""Seasonal-naive forecast: repeat the last season, with a constant-width band.

With season ``m``, let ``t`` be a series' last ``min(n, m)`` values and ``P``
be ``t`` padded to length ``m`` with its last value. Step ``h`` forecasts
``P[(len(t) + h - 1) mod m]``. The band is ``yhat ± z * s`` where ``s`` is the
sample std of the lag-``m`` differences (0 with fewer than two); only the
lower bound is floored at 0.

Plan: one window pass per series (lag and last date), one aggregate to the
per-series state (``s`` and the last ``m`` values as a short sorted array),
then an ``explode`` of the steps. No join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.errors import InvalidArgumentError
from demandflow.models.base import ForecastModel, check_horizon, forecast_frame


@dataclass(frozen=True)
class SeasonalNaive(ForecastModel):
    season: int = 7
    z: float = 1.96
    label: str = "seasonal_naive"

    def __post_init__(self) -> None:
        if self.season < 1:
            raise InvalidArgumentError(f"season must be >= 1, got {self.season}")

    @property
    def name(self) -> str:
        return self.label

    def state(self, train: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Per series: row count, last date, residual std and the last season of values."""
        keys = list(keys)
        m = self.season
        part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
        d = F.col("y") - F.lag("y", m).over(part.orderBy("ds"))
        rows = train.select(*keys, "ds", "y", d.alias("_d"), F.max("ds").over(part).alias("_last"))
        recent = F.when(F.col("ds") > F.date_sub(F.col("_last"), m), F.struct("ds", "y"))
        return rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.max("ds").alias("last_ds"),
            F.coalesce(F.stddev_samp("_d"), F.lit(0.0)).alias("s"),
            F.sort_array(F.collect_list(recent)).alias("tail"),
        )

    def forecast(self, train: DataFrame, keys: Sequence[str], horizon: int, future: DataFrame | None = None) -> DataFrame:
        h = check_horizon(horizon)
        keys = list(keys)
        st = self.state(train, keys).filter(F.col("n") >= 2)
        steps = st.select(*keys, "last_ds", "s", "tail", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
        size = F.size("tail")
        idx = F.pmod(size + F.col("step") - 1, F.lit(self.season))
        value = F.element_at(F.col("tail"), (F.least(idx, size - 1) + 1).cast("int")).getField("y")
        margin = F.lit(self.z) * F.col("s")
        out = steps.select(
            *keys,
            F.col("step").cast("int").alias("step"),
            F.date_add("last_ds", F.col("step")).alias("ds"),
            value.alias("yhat"),
            margin.alias("_margin"),
        )
        return forecast_frame(
            out.select(*keys, "step", "ds", "yhat",
                       F.greatest(F.col("yhat") - F.col("_margin"), F.lit(0.0)).alias("yhat_lower"),
                       (F.col("yhat") + F.col("_margin")).alias("yhat_upper")),
            keys, self.name,
        )
