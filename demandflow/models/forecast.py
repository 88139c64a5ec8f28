"""Forecast every series with a model chosen by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.errors import SchemaError
from demandflow.models.registry import build_model
from demandflow.operators import horizon


def forecast(panel: DataFrame, model_name: str, horizon_days: int = 42, keys: Sequence[str] = ("store",),
             future: DataFrame | None = None, replay_regressors: bool = False, regressors: Sequence[str] = (),
             **params) -> DataFrame:
    """Fit the named model on each series' full history and forecast ``horizon_days`` days.

    Regressors need future values: pass ``future`` keyed by ``keys`` and
    ``step``, or set ``replay_regressors`` to stand in the last days of each
    series' own regressors. Without ``keys`` the panel is one series, such as
    the network total.
    """
    keys = list(keys)
    missing = [c for c in [*keys, "ds", "y", *regressors] if c not in panel.columns]
    if missing:
        raise SchemaError(f"panel lacks columns {missing}")
    if regressors and future is None:
        if not replay_regressors:
            raise ValueError("regressors need future values; pass future= or replay_regressors=True")
        future = horizon.replay_regressors(panel, horizon_days, keys)
    model = build_model(model_name, regressors, **params)
    train = panel.select(*keys, "ds", "y", *regressors)
    fut = future.select(*keys, "step", *[F.col(r) for r in regressors]) if future is not None else None
    return model.forecast(train, keys, horizon_days, future=fut)
