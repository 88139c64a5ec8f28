"""Additive model: piecewise-linear trend plus weekly and yearly seasonality.

Following Taylor and Letham (2018), time is scaled to [0, 1] over the
history, the trend is linear with slope changes at 25 changepoints spread
over the first 80% of the history, and seasonality is a Fourier series of
order 3 for the week and 10 for the year (daily seasonality off). Demand is
scaled by its largest absolute value and the coefficients are fitted by
ridge-penalised least squares per series, which keeps the fit stable on
less than a year of data. The 95% interval comes from the in-sample residual
spread. Regressors, when given, enter as extra linear columns. All three
outputs are floored at 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from demandflow.models.batched import BatchedModel, History

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    angle = 2.0 * np.pi * np.outer(days, k) / period
    return np.hstack([np.sin(angle), np.cos(angle)])


def _design(days: np.ndarray, span: float, changepoints: np.ndarray) -> np.ndarray:
    t = days / span
    hinge = np.maximum(t[:, None] - changepoints[None, :], 0.0)
    return np.hstack([np.ones((len(t), 1)), t[:, None], hinge, _fourier(days, 7.0, WEEKLY_ORDER), _fourier(days, 365.25, YEARLY_ORDER)])


@lru_cache(maxsize=32)
def _calendar(days: bytes, horizon: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The columns of trend and seasons for these days (32-bit integers) and the ones ahead, and the products of the former.

    They hang on the days alone, so series of equal length share them.
    """
    day = np.frombuffer(days, np.int32).astype(float)
    span = max(day[-1], 1.0)
    n_cp = min(N_CHANGEPOINTS, len(day) // 10)
    changepoints = np.linspace(0, CHANGEPOINT_RANGE, n_cp + 2)[1:-1]
    past = _design(day, span, changepoints)
    return past, _design(day[-1] + np.arange(1.0, horizon + 1), span, changepoints), past.T @ past


def _fit_one(one: History, horizon: int, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    X, ahead, products = _calendar(one.day.astype(np.int32).tobytes(), horizon)
    if one.x.shape[1]:
        mixed = X.T @ one.x
        products = np.block([[products, mixed], [mixed.T, one.x.T @ one.x]])
        X, ahead = np.hstack([X, one.x]), np.hstack([ahead, one.ahead])
    scale = float(np.max(np.abs(one.y))) or 1.0
    penalty = np.full(X.shape[1], ridge)
    penalty[:2] = 1e-6
    beta = np.linalg.solve(products + np.diag(penalty), X.T @ (one.y / scale))
    spread = float(np.std(one.y / scale - X @ beta, ddof=1)) if len(one.y) > 1 else 0.0
    return ahead @ beta * scale, np.full(horizon, spread * scale)


def fit_forecast(series: Sequence[History], horizon: int, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of several series and their standard errors, a row for each."""
    yhat, spread = zip(*[_fit_one(one, horizon, ridge) for one in series], strict=True)
    return np.array(yhat), np.array(spread)


def AdditiveModel(regressors: Sequence[str] = (), ridge: float = 1.0) -> BatchedModel:
    """Trend plus weekly and yearly seasonality for every series; failed fits go to diagnostics."""
    return BatchedModel("prophet", lambda some, h: fit_forecast(some, h, ridge), regressors=regressors)
