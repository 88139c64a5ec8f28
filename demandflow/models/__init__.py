"""Forecasting models. Each one forecasts every series of a training panel at once.

A model is called as ``model.forecast(train, keys, horizon, future=None)`` and
returns ``(keys..., model, step, ds, yhat, yhat_lower, yhat_upper)``. Folds of a
backtest are one more key column, so the same call serves forecasts and
backtests.
"""
