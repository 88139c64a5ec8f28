"""Terms-based policies against a brute-force pandas computation, scenario laws and the grid."""

import math
from statistics import NormalDist

import pytest

from pyspark.sql import functions as F

from demandflow.functions.policy import days_of_cover
from demandflow.operators import policies, scenarios


@pytest.fixture()
def stats(spark):
    rows = [(1, 50.0, 10.0), (2, 20.0, 0.0), (3, 0.0, 0.0), (4, 80.0, 25.0), (5, 12.0, 3.0), (6, 9.0, 1.0)]
    return spark.createDataFrame(rows, "store long, avg_daily_demand double, demand_std double")


@pytest.fixture()
def terms(spark):
    rows = [
        (1, 1, 7.0, 2.0, 0.95, 50.0, 1.0, True),
        (2, 2, 3.0, 0.5, 0.99, 20.0, 2.0, True),
        (4, 4, 0.0, 0.0, 0.95, 50.0, 1.0, False),   # lead time 0: invalid
        (5, 5, 10.0, 1.0, 0.8, 0.0, 0.5, True),
    ]
    return spark.createDataFrame(rows, "store long, terms_id long, lead_time_days double, lead_time_std double, "
                                       "service_level double, ordering_cost double, holding_cost double, valid boolean")


def test_terms_policies_match_brute_force(stats, terms):
    pol, rejected = policies.terms_policies(stats, terms)
    got = {r.store: r for r in pol.collect()}
    assert sorted(got) == [1, 2, 5, 6]
    assert [r.store for r in rejected.collect()] == [4]
    params = {r.store: r for r in terms.collect()}
    for s, r in got.items():
        p = params.get(s)
        L, sL, sl, oc, hc = (p.lead_time_days, p.lead_time_std, p.service_level, p.ordering_cost, p.holding_cost) if p else (7.0, 0.0, 0.95, 50.0, 1.0)
        z = NormalDist().inv_cdf(sl)
        ss = z * math.sqrt(L * r.demand_std ** 2 + r.avg_daily_demand ** 2 * sL ** 2)
        rop = r.avg_daily_demand * L + ss
        eoq = math.sqrt(2 * 365 * r.avg_daily_demand * oc / hc)
        assert r.safety_stock == pytest.approx(ss, rel=1e-12)
        assert r.reorder_point == pytest.approx(rop, rel=1e-12)
        assert r.order_quantity == pytest.approx(eoq, rel=1e-12)
        assert r.overstock_threshold == pytest.approx(rop + 2 * eoq, rel=1e-12)
    assert got[1].safety_stock == pytest.approx(170.145, abs=1e-3)


def _scenarios(spark):
    rows = [("base", 1.0, 0.0, None, "x"), ("demand +20%", 1.2, 0.0, None, "x"), ("Demand +20% ", 1.2, 0.0, 0.99, "x"),
            ("cut", 1.0, -10.0, None, "x"), ("zero", 0.0, 0.0, None, "x"), ("neg", -1.0, 1.0, None, "x")]
    return spark.createDataFrame(rows, "name string, demand_multiplier double, lead_time_delta_days double, service_level double, note string")


def test_scenario_rules(spark, stats):
    sc = _scenarios(spark)
    params = scenarios.valid_scenarios(sc)
    assert sorted(p.scenario for p in params.collect()) == sorted(["base", "demand +20%", "Demand +20% ", "cut"])
    assert sorted(r.name for r in scenarios.rejected_scenarios(sc).collect()) == ["neg", "zero"]
    pol = {(r.store, r.scenario): r for r in scenarios.scenario_policy(stats, params).collect()}
    assert pol[(1, "cut")].lead_time_days == 1.0
    assert pol[(1, "demand +20%")].avg_daily_demand == pytest.approx(60.0)
    assert pol[(1, "Demand +20% ")].service_level == 0.99
    assert (3, "base") not in pol


def test_many_scenarios_and_a_bad_service_level(spark, stats):
    many = spark.range(10_001).selectExpr(
        "concat('s', id) name", "1.0D demand_multiplier", "0.0D lead_time_delta_days", "if(id = 7, 1.5D, 0.9D) service_level")
    rows = scenarios.scenario_policy(stats.filter("store = 1"), scenarios.valid_scenarios(many)).collect()
    assert len(rows) == 10_001
    assert [r.scenario for r in rows if r.safety_stock is None] == ["s7"]


def test_invalid_policy_columns_give_null(spark):
    rows = spark.createDataFrame(
        [(1, 7.0, 1.0, 5.0), (2, -1.0, 1.0, 5.0), (3, 7.0, 0.0, 5.0), (4, 7.0, 1.0, -5.0)], "store long, lead double, holding double, on_hand double"
    ).selectExpr("*", "10.0D avg_daily_demand", "2.0D demand_std")
    sized = policies.size_policy(rows, lead_time=F.col("lead"), holding_cost=F.col("holding"))
    got = {r.store: r for r in sized.withColumn("cover", days_of_cover(F.col("on_hand"), F.col("avg_daily_demand"))).collect()}
    assert got[1].reorder_point > 0 and got[1].cover == 0.5
    assert got[2].safety_stock is None and got[2].reorder_point is None and got[2].order_quantity > 0
    assert got[3].order_quantity is None and got[3].reorder_point > 0
    assert got[4].cover is None


def test_projected_demand_scales_with_multiplier(spark, stats):
    import datetime as dt
    base = spark.createDataFrame([(1, "seasonal_naive", h, dt.date(2024, 7, h), 10.0 + h, 5.0, 20.0 + h) for h in range(1, 22)],
                                 "store long, model string, step int, ds date, yhat double, yhat_lower double, yhat_upper double")
    params = scenarios.valid_scenarios(_scenarios(spark))
    proj = {r.scenario: r.projected_demand for r in scenarios.projected_demand(base, params).collect()}
    total = sum(10.0 + h for h in range(1, 22))
    assert proj["base"] == pytest.approx(total)
    assert proj["demand +20%"] == pytest.approx(1.2 * total)
    deltas = {r.scenario: r for r in scenarios.scenario_deltas(stats, base, params).collect() if r.store == 1}
    assert deltas["demand +20%"].projected_demand_pct == pytest.approx(20.0)
    assert deltas["demand +20%"].safety_stock_pct == pytest.approx(20.0)
    assert deltas["base"].reorder_point_pct == pytest.approx(0.0)


def test_sensitivity_grid_laws(spark, stats):
    rows = policies.sensitivity_grid(stats).toPandas()
    assert len(rows) == 5 * 12
    for _, g in rows.groupby("store"):
        by_sl = g.sort_values(["lead_time_days", "service_level"]).groupby("lead_time_days")
        for _, h in by_sl:
            assert h["safety_stock"].is_monotonic_increasing and h["reorder_point"].is_monotonic_increasing
        for _, h in g.sort_values(["service_level", "lead_time_days"]).groupby("service_level"):
            assert h["reorder_point"].is_monotonic_increasing
