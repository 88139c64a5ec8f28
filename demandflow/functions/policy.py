"""Continuous-review (s, Q) reorder policy as column expressions.

``mu`` and ``sd`` are the daily demand mean and standard deviation, ``L`` and
``sL`` the lead-time mean and standard deviation in days. Every argument may
be a column or a number. A number outside its range raises at once; a column's
value outside it gives NULL for that row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandflow.errors import InvalidArgumentError

DAYS_PER_YEAR = 365.0
STOCK_STATUSES = ["stockout", "at_risk", "healthy", "overstock"]


def _col(x: float | Column, name: str, *, positive: bool = False, non_negative: bool = False) -> Column:
    if isinstance(x, Column):
        return F.when(x > 0, x) if positive else F.when(x >= 0, x) if non_negative else x
    v = float(x)
    if positive and not v > 0:
        raise InvalidArgumentError(f"{name} must be > 0, got {x}")
    if non_negative and not v >= 0:
        raise InvalidArgumentError(f"{name} must be >= 0, got {x}")
    return F.lit(v)


def safety_stock(z: Column, sd, lead_time, lead_time_std=0.0, mu=0.0) -> Column:
    """``z * sqrt(L * sd^2 + mu^2 * sL^2)``; with ``sL = 0`` this is ``z * sd * sqrt(L)``."""
    sd_c = _col(sd, "demand std", non_negative=True)
    l_c = _col(lead_time, "lead time", positive=True)
    sl_c = _col(lead_time_std, "lead time std", non_negative=True)
    mu_c = _col(mu, "mean demand", non_negative=True)
    if not isinstance(lead_time_std, Column) and float(lead_time_std) == 0.0:
        return z * sd_c * F.sqrt(l_c)
    return z * F.sqrt(l_c * sd_c * sd_c + mu_c * mu_c * sl_c * sl_c)


def reorder_point(mu, lead_time, safety: Column) -> Column:
    """Demand over the lead time plus safety stock."""
    return _col(mu, "mean demand", non_negative=True) * _col(lead_time, "lead time", positive=True) + safety


def order_quantity(mu, ordering_cost=50.0, holding_cost=1.0) -> Column:
    """Economic order quantity ``sqrt(2 * 365 * mu * ordering / holding)``."""
    annual = F.lit(DAYS_PER_YEAR) * _col(mu, "mean demand", non_negative=True)
    return F.sqrt(F.lit(2.0) * annual * _col(ordering_cost, "ordering cost", non_negative=True)
                  / _col(holding_cost, "holding cost", positive=True))


def overstock_threshold(rop: Column, eoq: Column) -> Column:
    """Stock above the reorder point plus two order quantities counts as overstock."""
    return rop + F.lit(2.0) * eoq


def days_of_cover(on_hand: Column, mu: Column) -> Column:
    """Days the stock lasts at mean demand; infinite when demand is not positive, NULL for a negative count."""
    return F.when(mu <= 0, F.lit(float("inf"))).when(on_hand >= 0, on_hand / mu)


def stock_status(on_hand: Column, rop: Column, threshold: Column) -> Column:
    """``stockout`` at 0, ``at_risk`` up to the reorder point, ``overstock`` above the threshold.

    A missing or negative count has no status.
    """
    return (
        F.when(on_hand.isNull() | (on_hand < 0), F.lit(None).cast("string"))
        .when(on_hand == 0, F.lit("stockout"))
        .when(on_hand <= rop, F.lit("at_risk"))
        .when(on_hand > threshold, F.lit("overstock"))
        .otherwise(F.lit("healthy"))
    )
