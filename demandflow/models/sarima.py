"""Seasonal ARIMA with regressors, fitted for many series side by side with NumPy.

Demand less the regressors' effect is differenced ``d`` times and ``D`` times at the
season ``s``; the result ``w`` follows

    (1 - phi B..)(1 - Phi B^s..) w_t = (1 + theta B..)(1 + Theta B^s..) e_t.

Coefficients start from the Hannan-Rissanen (1982) regression on lags of ``w`` and of a long
autoregression's residuals. Gauss-Newton steps then minimise the conditional sum of
squares until it no longer falls. Neither stationarity nor invertibility is enforced. The
interval uses the psi weights of the model with its differences (Box and Jenkins, 1970), so
its width never shrinks with the step. All three outputs are floored at 0.

Arrays of demand and residuals hold one day per row and one series per column, so that a recursion over days handles
all series at each step. All columns end on the last day. Shorter series begin with zeros, which is what the recursions
take earlier values for. Each series has its own coefficients and stops when its own fit is done.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np

from demandflow.models.batched import BatchedModel, History

Order = tuple[int, int, int]
#: The fit ends when a step lowers the sum of squares by less than this share.
TOLERANCE = 1e-7
#: Days that a step of a recursion covers at least.
DAYS_AT_ONCE = 16
#: Series whose fits take a step together, so that their arrays stay in a processor's cache. One that is done makes room for the next.
AT_ONCE = 48
#: So few series cost no more than one.
FEW = 8


def _lag_polynomial(coefs: np.ndarray, lag: int) -> np.ndarray:
    out = np.zeros((len(coefs), coefs.shape[1] * lag + 1))
    out[:, 0] = 1.0
    out[:, lag::lag] = coefs
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The products of two polynomials, row by row."""
    out = np.zeros((max(len(a), len(b)), a.shape[1] + b.shape[1] - 1))
    for i in range(a.shape[1]):
        out[:, i:i + b.shape[1]] += a[:, i:i + 1] * b
    return out


def _parts(params: np.ndarray, order: Order, seasonal: Order, s: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The autoregressive polynomial in the lag operator, and the daily and seasonal moving-average coefficients."""
    phi, sphi, theta, stheta = np.split(params, np.cumsum([order[0], seasonal[0], order[2]]), axis=1)
    return _product(_lag_polynomial(-phi, 1), _lag_polynomial(-sphi, s)), theta, stheta


def _filtered(z: np.ndarray, coefs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``coefs[0] z_t + coefs[1] z_(t-1) + ...`` from the first day with all its lags on, 0 before; series begin at ``first``."""
    out = coefs[:, 0] * z
    for lag in range(1, min(coefs.shape[1], len(z))):
        if coefs[:, lag].any():
            out[lag:] += coefs[:, lag] * z[:-lag]
    begin = first + coefs.shape[1] - 1
    early = out[:begin.max()]
    early[np.arange(len(early))[:, None] < begin] = 0.0
    return out


def _divide(z: np.ndarray, coefs: np.ndarray, lag: int) -> None:
    """Replace z by the series e with ``e_t + coefs[0] e_(t-lag) + coefs[1] e_(t-2 lag) + ... = z_t``, values before the first being 0.

    A polynomial times its mirror image has even powers only. So both sides are first filtered with the mirror image,
    which doubles the lags, until a step of the recursion covers many days at once.
    """
    p = _lag_polynomial(coefs, 1)
    while lag < min(DAYS_AT_ONCE, len(z)):
        mirror = p * (-1.0) ** np.arange(p.shape[1])
        shifted = [(back, c * z[:-back]) for back, c in zip(range(lag, len(z), lag), mirror.T[1:])]
        for back, part in shifted:
            z[back:] += part
        p = _product(p, mirror)[:, ::2]
        lag *= 2
    blocks = [z[day:day + lag] for day in range(0, len(z), lag)]
    columns = [np.ascontiguousarray(c) for c in p.T[1:]]
    for i, now in enumerate(blocks):
        for k, c in enumerate(columns[:i], 1):
            now -= c * blocks[i - k][:len(now)]


def _residuals(w: np.ndarray, first: np.ndarray, ar: np.ndarray, theta: np.ndarray, stheta: np.ndarray, s: int) -> np.ndarray:
    """Residuals from the first day with all its lags on; earlier shocks count as 0."""
    e = _filtered(w, ar, first)
    _divide(e, stheta, s)
    _divide(e, theta, 1)
    return e


def _lagged(x: np.ndarray, lags: Sequence[int], start: int) -> np.ndarray:
    return np.column_stack([x[start - k: len(x) - k] for k in lags]) if lags else np.zeros((len(x) - start, 0))


def _first_guess(w: np.ndarray, order: Order, seasonal: Order, s: int) -> np.ndarray:
    """Hannan-Rissanen coefficients; zeros for a series too short for the long autoregression."""
    ar_lags = [*range(1, order[0] + 1), *(s * k for k in range(1, seasonal[0] + 1))]
    ma_lags = [*range(1, order[2] + 1), *(s * k for k in range(1, seasonal[2] + 1))]
    long = min(3 * s, max(s + 2, len(w) // 5))
    start = long + max([0, *ar_lags, *ma_lags])
    if len(w) < start + long + 10:
        return np.zeros(len(ar_lags) + len(ma_lags))
    lags = _lagged(w, range(1, long + 1), long)
    e = np.zeros(len(w))
    e[long:] = w[long:] - lags @ np.linalg.lstsq(lags, w[long:], rcond=None)[0]
    design = np.hstack([_lagged(w, ar_lags, start), _lagged(e, ma_lags, start)])
    return np.linalg.lstsq(design, w[start:], rcond=None)[0]


def _steps(slope: np.ndarray, e: np.ndarray) -> np.ndarray:
    """The shortest least-squares solution of ``slope @ step = -e`` for each series."""
    r = np.linalg.qr(np.concatenate([slope, e[:, :, None]], axis=2), mode="r")
    n = slope.shape[2]
    inverse = np.linalg.pinv(r[:, :n, :n], rcond=np.finfo(float).eps * slope.shape[1])
    return -(inverse @ r[:, :n, n:])[:, :, 0]


def _least_squares(residuals, starts: Sequence[np.ndarray]) -> np.ndarray:
    """Gauss-Newton from each series' best start; any step that lowers a finite sum of squares is taken.

    ``residuals(params, rows)`` has those of the series ``rows``, a column for each.
    """
    def loss(p, rows):
        with np.errstate(all="ignore"):
            value = np.square(residuals(p, rows)).sum(axis=0)
        return np.where(np.isfinite(value), value, np.inf)

    rows = np.arange(len(starts[0]))
    losses = np.array([loss(p, rows) for p in starts])
    best, lowest = np.array(starts)[losses.argmin(axis=0), rows], losses.min(axis=0)
    if not np.isfinite(lowest).all():
        raise ValueError("no start of the fit has finite residuals")
    todo = rows[lowest > 0]
    while len(todo):
        rows, later = todo[:AT_ONCE], todo[AT_ONCE:]
        p = best[rows]
        size = 1e-6 * np.maximum(np.abs(p), 1.0)
        moved = np.concatenate([p[None], p + size * np.eye(p.shape[1])[:, None]])
        with np.errstate(all="ignore"):
            found = residuals(moved.reshape(-1, p.shape[1]), np.tile(rows, len(moved)))
            e, *others = np.ascontiguousarray(found.T).reshape(len(moved), len(rows), -1)
            slope = np.stack([(other - e) / size[:, i:i + 1] for i, other in enumerate(others)], axis=2)
        fine = np.isfinite(slope).all(axis=(1, 2))
        rows, p = rows[fine], p[fine]
        direction, before, waiting = _steps(slope[fine], e[fine]), lowest[rows], np.arange(len(rows))
        # For a few series, trying all lengths at once takes no longer than trying one.
        for halvings in ([0], [1, 2, 3], range(4, 12)) if len(rows) > FEW else [range(12)]:
            tried = p[waiting] + direction[waiting] / 2.0 ** np.array(halvings)[:, None, None]
            value = loss(tried.reshape(-1, p.shape[1]), np.tile(rows[waiting], len(tried))).reshape(len(tried), -1)
            lower = value < before[waiting]
            found, longest = np.flatnonzero(lower.any(axis=0)), lower.argmax(axis=0)
            best[rows[waiting[found]]], lowest[rows[waiting[found]]] = tried[longest[found], found], value[longest[found], found]
            waiting = np.delete(waiting, found)
            if not len(waiting):
                break
        going = ((before - lowest[rows]) / before >= TOLERANCE) & (lowest[rows] > 0)
        todo = np.concatenate([rows[going], later])
    return best


def _fit(y: np.ndarray, x: np.ndarray, first: np.ndarray, order: Order, seasonal: Order, s: int) -> np.ndarray:
    """Coefficients of every series (columns of ``y``; ``x`` has the regressors last), which begins at its ``first``."""
    differences = _differences(order, seasonal, s)
    begin, k = first + differences.shape[1] - 1, x.shape[2]
    w = _filtered(y, differences, first)
    dx = [_filtered(x[:, :, i], differences, first) for i in range(k)]
    n = order[0] + seasonal[0] + order[2] + seasonal[2]
    days = len(w) - first
    few = days - (begin - first) - order[0] - s * seasonal[0] <= n + k
    if few.any():
        raise ValueError(f"{days[few][0]} rows are too few for {n + k} coefficients")
    if not n + k:
        return np.zeros((len(first), 0))
    guess, effect = np.zeros((len(first), n)), np.zeros((len(first), k))
    for i, b in enumerate(begin):
        flags = np.array([column[b:, i] for column in dx]).reshape(k, len(w) - b).T
        if k:
            effect[i] = np.linalg.lstsq(flags, w[b:, i], rcond=None)[0]
        guess[i] = _first_guess(w[b:, i] - (flags @ effect[i] if k else 0.0), order, seasonal, s)

    def residuals(p: np.ndarray, rows: np.ndarray) -> np.ndarray:
        left = w[:, rows]
        for i, column in enumerate(dx, n):
            left -= column[:, rows] * p[:, i]
        return _residuals(left, begin[rows], *_parts(p[:, :n], order, seasonal, s), s)

    return _least_squares(residuals, [np.hstack([share * guess, effect]) for share in (1.0, 0.5, 0.0)])


def fit_coefficients(y: np.ndarray, x: np.ndarray, order: Order = (1, 1, 1), seasonal: Order = (1, 0, 1), s: int = 7) -> np.ndarray:
    """Coefficients phi, Phi, theta, Theta of one series, then one for each column of ``x``."""
    return _fit(y[:, None], x[:, None], np.zeros(1, int), order, seasonal, s)[0]


def _differences(order: Order, seasonal: Order, s: int) -> np.ndarray:
    once, season = _lag_polynomial(np.array([[-1.0]]), 1), _lag_polynomial(np.array([[-1.0]]), s)
    return reduce(_product, [once] * order[1] + [season] * seasonal[1], np.ones((1, 1)))


def fit_forecast(series: Sequence[History], horizon: int, season: int = 7, order: Order = (1, 1, 1),
                 seasonal_order: Order = (1, 0, 1)) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of several series and their standard errors, a row for each."""
    days, k = max(len(one.y) for one in series), series[0].x.shape[1]
    first = np.array([days - len(one.y) for one in series])
    y, x = np.zeros((days, len(series))), np.zeros((days, len(series), k))
    for i, one in enumerate(series):
        y[first[i]:, i], x[first[i]:, i] = one.y, one.x
    params = _fit(y, x, first, order, seasonal_order, season)
    n = params.shape[1] - k
    ar, theta, stheta = _parts(params[:, :n], order, seasonal_order, season)
    ma = _product(_lag_polynomial(theta, 1), _lag_polynomial(stheta, season))
    full = _product(ar, _differences(order, seasonal_order, season))
    effect = params[:, n:, None]
    level_series = y - np.einsum("dsk,sk->ds", x, params[:, n:]) if k else y
    e = _residuals(level_series, first, full, theta, stheta, season)
    # The recursion goes on with future shocks at 0; a unit shock's path gives the psi weights.
    ahead = np.zeros((len(series), horizon))
    past, shocks = np.hstack([level_series.T, ahead]), np.hstack([e.T, ahead])
    psi = np.hstack([ma, ahead])[:, :horizon]
    for h in range(horizon):
        t = days + h
        back, moved, known = min(t, full.shape[1] - 1), min(t, ma.shape[1] - 1), min(h, full.shape[1] - 1)
        past[:, t] = (ma[:, 1:moved + 1] * shocks[:, t - moved:t][:, ::-1]).sum(axis=1) - (
            full[:, 1:back + 1] * past[:, t - back:t][:, ::-1]).sum(axis=1)
        psi[:, h] -= (full[:, 1:known + 1] * psi[:, h - known:h][:, ::-1]).sum(axis=1)
    variance = np.square(e).sum(axis=0) / (days - first - full.shape[1] + 1)
    yhat = past[:, days:] + ((np.stack([one.ahead for one in series]) @ effect)[:, :, 0] if k else 0.0)
    return yhat, np.sqrt(variance[:, None] * np.cumsum(psi ** 2, axis=1))


def SeasonalArima(season: int = 7, order: Order = (1, 1, 1), seasonal_order: Order = (1, 0, 1), level: float = 0.95,
                  regressors: Sequence[str] = ()) -> BatchedModel:
    """Seasonal ARIMA for every series, with an interval of the given level; series that cannot be fitted go to diagnostics."""
    return BatchedModel("sarima", lambda some, h: fit_forecast(some, h, season, order, seasonal_order), regressors=regressors, level=level)
