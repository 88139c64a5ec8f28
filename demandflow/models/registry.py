"""Models usable by name in forecasts and backtests, including user-registered ones.

``register_model(name, factory)`` adds a model; a plain per-series pandas
function can be registered with ``register_series_function``, and it then
runs on every series in parallel through grouped pandas, exactly like the
built-in per-series models.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd

from demandflow.models.additive import AdditiveModel
from demandflow.models.base import available_models, build_model, register_model, unregister_model
from demandflow.models.grouped import GroupedModel
from demandflow.models.naive import SeasonalNaive
from demandflow.models.sarima import SeasonalArima

BUILT_IN = {
    "seasonal_naive": SeasonalNaive,
    "sarima": SeasonalArima,
    "prophet": AdditiveModel,
}


def _register_built_ins() -> None:
    for name, factory in BUILT_IN.items():
        if name not in available_models():
            register_model(name, factory, takes_regressors=factory is not SeasonalNaive)


def register_series_function(name: str, fn: Callable[[pd.DataFrame, pd.DataFrame | None, int], pd.DataFrame],
                             *, min_rows: int = 2) -> None:
    """Register a function ``fn(history, future, horizon) -> (step, ds, yhat, yhat_lower, yhat_upper)``.

    ``history`` is one series sorted by date with columns ``ds``, ``y`` and any regressors,
    whose planned values ``future`` holds by ``step``.
    The forecast keeps the output shape of every other model.
    """
    register_model(
        name, lambda regressors=(): GroupedModel(name, fn, min_rows=min_rows, regressors=regressors), takes_regressors=True)


_register_built_ins()

__all__ = ["available_models", "build_model", "register_model", "register_series_function", "unregister_model", "BUILT_IN"]
