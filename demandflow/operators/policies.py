"""Reorder policies sized from recent demand, stock classification and alert reports.

A policy row per series holds the demand mean and std, safety stock, reorder
point, order quantity and overstock threshold. Parameters may be literals
(folded into the plan) or per-series columns such as current supply terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow.functions import policy as P
from demandflow.functions.normal import normal_quantile, service_factor, z_value
from demandflow.functions.rounding import round_half_even
from demandflow.operators.feeds import TERM_DEFAULTS

POLICY_COLUMNS = ["avg_daily_demand", "demand_std", "safety_stock", "reorder_point", "order_quantity", "overstock_threshold"]
ALERT_COLUMNS = [*POLICY_COLUMNS, "on_hand", "days_of_cover", "status"]


def size_policy(stats: DataFrame, *, service_level: float | Column = 0.95, lead_time: float | Column = 7.0,
                lead_time_std: float | Column = 0.0, ordering_cost: float | Column = 50.0,
                holding_cost: float | Column = 1.0, z: Column | None = None) -> DataFrame:
    """Add the policy columns to rows carrying ``avg_daily_demand`` and ``demand_std``."""
    if not isinstance(service_level, Column) and not 0.5 <= float(service_level) < 1:
        raise ValueError(f"service level must lie in [0.5, 1), got {service_level}")
    zc = z if z is not None else service_factor(service_level)
    mu, sd = F.col("avg_daily_demand"), F.col("demand_std")
    ss = P.safety_stock(zc, sd, lead_time, lead_time_std, mu)
    out = stats.withColumn("safety_stock", ss)
    out = out.withColumn("reorder_point", P.reorder_point(mu, lead_time, F.col("safety_stock")))
    out = out.withColumn("order_quantity", P.order_quantity(mu, ordering_cost, holding_cost))
    return out.withColumn("overstock_threshold", P.overstock_threshold(F.col("reorder_point"), F.col("order_quantity")))


def series_policies(stats: DataFrame, keys: Sequence[str] = ("store",), service_level: float = 0.95,
                    lead_time: float = 7.0) -> DataFrame:
    """The default policy of every series with positive recent demand; others are dropped."""
    keys = list(keys)
    positive = stats.filter(F.col("avg_daily_demand") > 0)
    out = size_policy(positive, service_level=service_level, lead_time=lead_time)
    return out.select(
        *keys, "avg_daily_demand", "demand_std",
        F.lit(float(lead_time)).alias("lead_time_days"), F.lit(float(service_level)).alias("service_level"),
        "safety_stock", "reorder_point", "order_quantity", "overstock_threshold",
    )


def size_by_terms(rows: DataFrame) -> DataFrame:
    """Add the policy columns to rows carrying demand statistics and valid supply terms."""
    return size_policy(
        rows,
        service_level=F.col("service_level"),
        lead_time=F.col("lead_time_days"),
        lead_time_std=F.col("lead_time_std"),
        ordering_cost=F.col("ordering_cost"),
        holding_cost=F.col("holding_cost"),
        z=normal_quantile(F.col("service_level")),
    )


def terms_policies(stats: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Policies from each store's own current terms; defaults where a store has none.

    Returns ``(policies, rejected)``: stores whose terms are not valid are left
    out of the policies and listed in ``rejected`` with their terms.
    """
    positive = stats.filter(F.col("avg_daily_demand") > 0)
    t = terms.select("store", *TERM_DEFAULTS, F.col("valid").alias("_valid"))
    joined = positive.join(t, "store", "left").select(
        "store", "avg_daily_demand", "demand_std",
        *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in TERM_DEFAULTS.items()],
        F.coalesce(F.col("_valid"), F.lit(True)).alias("_valid"),
    )
    rejected = joined.filter(~F.col("_valid")).drop("_valid")
    good = joined.filter(F.col("_valid")).drop("_valid")
    policies = size_by_terms(good).select(
        "store", "avg_daily_demand", "demand_std", "lead_time_days", "lead_time_std", "service_level",
        "safety_stock", "reorder_point", "order_quantity", "overstock_threshold",
    )
    return policies, rejected


def classify(policies: DataFrame, positions: DataFrame, keys: Sequence[str] = ("store",),
             carry: Sequence[str] = ()) -> DataFrame:
    """Attach each series' latest count and classify it against its policy.

    A series with no count, or a null or negative count, keeps the counted
    value but has no status and no cover. Counts of unknown series are ignored.
    ``carry`` names further position columns to keep.
    """
    keys = list(keys)
    pos = positions.select(*keys, "on_hand", *carry)
    joined = policies.join(pos, keys, "left")
    usable = F.col("on_hand").isNotNull() & (F.col("on_hand") >= 0)
    return joined.withColumn(
        "days_of_cover", F.when(usable, P.days_of_cover(F.col("on_hand"), F.col("avg_daily_demand")))
    ).withColumn("status", P.stock_status(F.col("on_hand"), F.col("reorder_point"), F.col("overstock_threshold")))


def alert_diagnostics(alerts: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """One row per alerted series whose count is missing or unusable."""
    problem = F.when(F.col("on_hand").isNull(), "missing_or_null_count").when(F.col("on_hand") < 0, "negative_count")
    return alerts.filter(F.col("status").isNull()).select(*keys, "on_hand", problem.alias("problem"))


def status_counts(alerts: DataFrame) -> DataFrame:
    """Series per status, all four statuses listed, zero when none."""
    spark = alerts.sparkSession
    statuses = spark.createDataFrame([(s,) for s in P.STOCK_STATUSES], "status string")
    counts = alerts.filter(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("n_stores"))
    return statuses.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce(F.col("n_stores"), F.lit(0)).cast("long").alias("n_stores")
    )


def alerts_by_status(alerts: DataFrame, status: str = "at_risk", keys: Sequence[str] = ("store",)) -> DataFrame:
    """Alert rows of one status (``all`` keeps every row), rounded half to even for display."""
    keys = list(keys)
    rows = alerts if status == "all" else alerts.filter(F.col("status") == status)
    return rows.select(
        *keys,
        round_half_even(F.col("avg_daily_demand"), 0).alias("avg_daily_demand"),
        round_half_even(F.col("safety_stock"), 0).alias("safety_stock"),
        round_half_even(F.col("reorder_point"), 0).alias("reorder_point"),
        round_half_even(F.col("on_hand"), 0).alias("on_hand"),
        round_half_even(F.col("days_of_cover"), 1).alias("days_of_cover"),
        "status",
    )


SERVICE_GRID = [0.90, 0.95, 0.98, 0.99]
LEAD_GRID = [3.0, 7.0, 14.0]


def sensitivity_grid(stats: DataFrame, service_levels: Sequence[float] = SERVICE_GRID,
                     lead_times: Sequence[float] = LEAD_GRID, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Safety stock and reorder point of every series across a grid of service levels and lead times.

    The grid is a literal array expanded on each row, so no join is needed.
    """
    keys = list(keys)
    grid = F.array(*[
        F.struct(F.lit(float(s)).alias("service_level"), F.lit(float(l)).alias("lead_time_days"), F.lit(z_value(s)).alias("z"))
        for s in service_levels for l in lead_times
    ])
    rows = stats.filter(F.col("avg_daily_demand") > 0).select(*keys, "avg_daily_demand", "demand_std", F.inline(grid))
    ss = F.col("z") * F.col("demand_std") * F.sqrt(F.col("lead_time_days"))
    return rows.select(
        *keys, "service_level", "lead_time_days", ss.alias("safety_stock"),
        (F.col("avg_daily_demand") * F.col("lead_time_days") + ss).alias("reorder_point"),
    )
