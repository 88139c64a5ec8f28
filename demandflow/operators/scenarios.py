"""What-if scenarios: scaled forecasts, recomputed policies and deltas against the base.

A scenario scales demand (mean, std and forecast) by a multiplier > 0, shifts
the lead time (floored at 1 day) and may override the service level. Every
series meets every scenario, so the scenarios are joined as a table without a
key; Spark sends the smaller side to the other while it is small. Series are
reduced to one row before they meet the scenarios wherever the result allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.functions.normal import service_factor
from demandflow.operators.policies import size_policy

DEFAULT_SERVICE_LEVEL = 0.95
BASE_LEAD_TIME = 7.0


def rejected_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios that cannot be applied because their multiplier is not > 0."""
    bad = F.col("demand_multiplier").isNull() | ~(F.col("demand_multiplier") > 0)
    return scenarios.filter(bad).select("name", "demand_multiplier", F.lit("multiplier_not_positive").alias("reason"))


def valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """The scenarios that can be applied, as parameters, names exactly as stored.

    A service level outside (0, 1) has no safety factor: its policies have NULL
    quantities, and all other scenarios are unaffected.
    """
    level = F.coalesce(F.col("service_level"), F.lit(DEFAULT_SERVICE_LEVEL))
    return scenarios.filter(F.col("demand_multiplier") > 0).select(
        F.col("name").alias("scenario"),
        F.col("demand_multiplier").cast("double").alias("multiplier"),
        F.coalesce(F.col("lead_time_delta_days"), F.lit(0.0)).alias("lead_delta"),
        level.alias("scen_service_level"),
        service_factor(F.when((level > 0) & (level < 1), level)).alias("z"),
    )


def scenario_forecast(base: DataFrame, scenarios: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Base forecast and band scaled by each scenario's multiplier."""
    keys = list(keys)
    rows = base.select(*keys, "step", "ds", "yhat", "yhat_lower", "yhat_upper").crossJoin(scenarios)
    m = F.col("multiplier")
    return rows.select(
        *keys, "scenario", "step", "ds",
        (F.col("yhat") * m).alias("yhat"), (F.col("yhat_lower") * m).alias("yhat_lower"), (F.col("yhat_upper") * m).alias("yhat_upper"),
    )


def projected_demand(base: DataFrame, scenarios: DataFrame, keys: Sequence[str] = ("store",)) -> DataFrame:
    """Sum of the scaled forecast over the horizon per series and scenario."""
    total = base.groupBy(*keys).agg(F.sum("yhat").alias("base_demand")).crossJoin(scenarios)
    return total.select(*keys, "scenario", (F.col("base_demand") * F.col("multiplier")).alias("projected_demand"))


def scenario_policy(stats: DataFrame, scenarios: DataFrame, keys: Sequence[str] = ("store",),
                    base_lead_time: float = BASE_LEAD_TIME) -> DataFrame:
    """Each series' policy recomputed under every scenario (lead time std 0)."""
    keys = list(keys)
    rows = stats.filter(F.col("avg_daily_demand") > 0).select(*keys, "avg_daily_demand", "demand_std").crossJoin(scenarios)
    scaled = rows.select(
        *keys, "scenario",
        (F.col("avg_daily_demand") * F.col("multiplier")).alias("avg_daily_demand"),
        (F.col("demand_std") * F.col("multiplier")).alias("demand_std"),
        F.greatest(F.lit(1.0), F.lit(float(base_lead_time)) + F.col("lead_delta")).alias("lead_time_days"),
        F.col("scen_service_level").alias("service_level"),
        "z",
    )
    sized = size_policy(scaled, service_level=F.col("service_level"), lead_time=F.col("lead_time_days"), z=F.col("z"))
    return sized.select(
        *keys, "scenario", "avg_daily_demand", "demand_std", "lead_time_days", "service_level",
        "safety_stock", "reorder_point", "order_quantity", "overstock_threshold",
    )


def scenario_deltas(stats: DataFrame, base_forecast: DataFrame, scenarios: DataFrame, keys: Sequence[str] = ("store",),
                    base_lead_time: float = BASE_LEAD_TIME) -> DataFrame:
    """Percent change of safety stock, reorder point and projected demand against the base.

    The base is the same series with multiplier 1 and no lead-time change,
    at the scenario's own service level. A zero base gives NULL. The forecast
    is summed per series before the scenarios scale it.
    """
    keys = list(keys)
    rows = stats.filter(F.col("avg_daily_demand") > 0).select(*keys, "avg_daily_demand", "demand_std").crossJoin(scenarios)
    lead = F.greatest(F.lit(1.0), F.lit(float(base_lead_time)) + F.col("lead_delta"))
    mu_s = F.col("avg_daily_demand") * F.col("multiplier")
    sd_s = F.col("demand_std") * F.col("multiplier")
    ss = F.col("z") * sd_s * F.sqrt(lead)
    base_ss = F.col("z") * F.col("demand_std") * F.sqrt(F.lit(float(base_lead_time)))
    policy_side = rows.select(
        *keys, "scenario", "multiplier", ss.alias("safety_stock"), (mu_s * lead + ss).alias("reorder_point"), base_ss.alias("base_ss"),
        (F.col("avg_daily_demand") * F.lit(float(base_lead_time)) + base_ss).alias("base_rop"),
    )
    demand = base_forecast.groupBy(*keys).agg(F.sum("yhat").alias("base_demand"))
    out = policy_side.join(demand, keys, "left").withColumn("projected_demand", F.col("base_demand") * F.col("multiplier"))

    def pct(v: str, b: str):
        return F.when(F.col(b) != 0, F.lit(100.0) * (F.col(v) - F.col(b)) / F.col(b))

    return out.select(
        *keys, "scenario", "safety_stock", "reorder_point", "projected_demand",
        pct("safety_stock", "base_ss").alias("safety_stock_pct"),
        pct("reorder_point", "base_rop").alias("reorder_point_pct"),
        pct("projected_demand", "base_demand").alias("projected_demand_pct"),
    )
