"""Model interface, output shape and the registry of models usable by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.errors import InvalidArgumentError
from demandflow.session import ensure_checkpoint_dir

FORECAST_COLUMNS = ["model", "step", "ds", "yhat", "yhat_lower", "yhat_upper"]


def check_horizon(horizon: int) -> int:
    if not 1 <= int(horizon) <= 365:
        raise InvalidArgumentError(f"horizon must lie in [1, 365], got {horizon}")
    return int(horizon)


def forecast_frame(df: DataFrame, keys: Sequence[str], model: str) -> DataFrame:
    """Put forecast rows in the shared output shape."""
    return df.select(
        *keys,
        F.lit(model).alias("model"),
        F.col("step").cast("int").alias("step"),
        F.col("ds").cast("date").alias("ds"),
        F.col("yhat").cast("double").alias("yhat"),
        F.col("yhat_lower").cast("double").alias("yhat_lower"),
        F.col("yhat_upper").cast("double").alias("yhat_upper"),
    )


def no_forecast(train: DataFrame, keys: Sequence[str], model: str) -> DataFrame:
    """A forecast without rows."""
    nothing = F.lit(None)
    rows = train.limit(0).select(*keys, *[nothing.alias(c) for c in FORECAST_COLUMNS if c != "model"])
    return forecast_frame(rows, keys, model)


class ForecastModel:
    """A model forecasts all series of a training panel ``(keys..., ds, y, regressors...)``."""

    @property
    def name(self) -> str:
        raise NotImplementedError

    def forecast(self, train: DataFrame, keys: Sequence[str], horizon: int, future: DataFrame | None = None) -> DataFrame:
        raise NotImplementedError

    #: Why a series may have no forecast, for models that fit all series at once.
    needs = "no forecast could be made"

    def forecast_all(self, train: DataFrame, keys: Sequence[str], horizon: int, future: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Fit once; returns the forecasts and the series without one (keys..., error), each with the reason.

        A model that breaks down leaves all its series without a forecast, and others compared with it go on.
        """
        keys, error = list(keys), self.needs
        ensure_checkpoint_dir(train.sparkSession)
        try:
            found = self.forecast(train, keys, horizon, future).checkpoint()
        except InvalidArgumentError:
            raise
        except Exception as err:
            error = f"{type(err).__name__}: {err}"[:500]
            found = no_forecast(train, keys, self.name)
        series = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        missing = series.join(found.select(*keys).distinct(), keys, "left_anti") if keys else series.filter(F.lit(found.isEmpty()))
        return found, missing.select(*keys, F.lit(error).alias("error"))

    def diagnostics(self) -> DataFrame | None:
        """Series the last call could not fit, when the model reports them."""
        return None


class Registration(NamedTuple):
    """How a named model is made, and whether its factory takes ``regressors``."""

    factory: Callable[..., ForecastModel]
    takes_regressors: bool


_NAMED: dict[str, Registration] = {}


def register_model(name: str, factory: Callable[..., ForecastModel], *, takes_regressors: bool = False) -> None:
    """Give a model a name for forecasts and backtests. A name in use stays with its model."""
    if not isinstance(name, str) or not name.strip():
        raise InvalidArgumentError("a model needs a name that is not blank")
    added = Registration(factory, takes_regressors)
    if _NAMED.setdefault(name, added) is not added:
        raise InvalidArgumentError(f"the name {name!r} belongs to another model")


def unregister_model(name: str) -> None:
    _NAMED.pop(name, None)


def available_models() -> list[str]:
    """All names in use, sorted."""
    return sorted(_NAMED)


def build_model(name: str, regressors: Sequence[str] = (), **params) -> ForecastModel:
    """Make the model of that name. One that takes no regressors forecasts without them."""
    found = _NAMED.get(name)
    if found is None:
        raise InvalidArgumentError(f"no model is called {name!r}; the names in use are {', '.join(available_models())}")
    return found.factory(**params, **({"regressors": list(regressors)} if found.takes_regressors else {}))
