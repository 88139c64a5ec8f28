"""Accuracy measures, the normal quantile, policy math and rounding on hand-made rows."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from demandflow.errors import InvalidArgumentError
from demandflow.functions import policy as P
from demandflow.functions.normal import normal_quantile, service_factor, z_value


def test_normal_quantile_matches_python(spark):
    ps = [1e-10, 0.001, 0.02425, 0.3, 0.5, 0.75, 0.9, 0.95, 0.975, 0.99, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(normal_quantile(F.col("p")).alias("z")).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(NormalDist().inv_cdf(p), abs=1e-12)


def test_normal_quantile_outside_unit_interval_is_null(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-0.1,), (1.2,), (None,)], "p double")
    assert all(r.z is None for r in df.select(normal_quantile(F.col("p")).alias("z")).collect())


def test_service_factor_literal():
    assert z_value(0.95) == pytest.approx(1.6449, abs=1e-4)
    assert z_value(0.5) == 0.0
    for bad in (0, 1, -0.1, 1.2):
        with pytest.raises(InvalidArgumentError):
            service_factor(bad)


def _policy_row(spark, mu, sd, lead, lead_std=0.0):
    df = spark.createDataFrame([(float(mu), float(sd))], "mu double, sd double")
    z = service_factor(0.95)
    ss = P.safety_stock(z, F.col("sd"), lead, lead_std, F.col("mu"))
    rop = P.reorder_point(F.col("mu"), lead, ss)
    eoq = P.order_quantity(F.col("mu"), 50.0, 1.0)
    return df.select(ss.alias("ss"), rop.alias("rop"), eoq.alias("eoq"), P.overstock_threshold(rop, eoq).alias("thr")).first()


def test_safety_stock_known_values(spark):
    assert _policy_row(spark, 0, 10, 4).ss == pytest.approx(32.897, abs=1e-3)
    assert _policy_row(spark, 50, 10, 7).ss == pytest.approx(43.519, abs=1e-3)
    assert _policy_row(spark, 50, 10, 7, 2.0).ss == pytest.approx(170.145, abs=1e-3)


def test_policy_known_values(spark):
    r = _policy_row(spark, 100, 20, 7)
    assert r.ss == pytest.approx(87.037, abs=1e-3)
    assert r.rop == pytest.approx(787.037, abs=1e-3)
    assert r.eoq == pytest.approx(1910.497, abs=1e-3)
    assert r.thr == pytest.approx(4608.032, abs=1e-3)


def test_reorder_point_and_order_quantity(spark):
    df = spark.range(1)
    r = df.select(P.reorder_point(50.0, 7.0, F.lit(30.0)).alias("rop"),
                  P.order_quantity(3650.0 / 365.0, 50.0, 2.0).alias("eoq")).first()
    assert r.rop == pytest.approx(380.0)
    assert r.eoq == pytest.approx(427.2, abs=0.05)


def test_invalid_literals_raise():
    with pytest.raises(InvalidArgumentError):
        P.safety_stock(F.lit(1.0), 10.0, 0.0)
    with pytest.raises(InvalidArgumentError):
        P.order_quantity(1.0, 50.0, 0.0)


def test_cover_and_status_boundaries(spark):
    rows = [(0.0,), (5.0,), (10.0,), (30.0,), (30.5,), (-1.0,), (None,)]
    df = spark.createDataFrame(rows, "on_hand double")
    out = df.select(
        "on_hand",
        P.stock_status(F.col("on_hand"), F.lit(10.0), F.lit(30.0)).alias("s"),
        P.days_of_cover(F.col("on_hand"), F.lit(20.0)).alias("c"),
        P.days_of_cover(F.col("on_hand"), F.lit(0.0)).alias("inf"),
    ).collect()
    status = {r.on_hand: r.s for r in out}
    assert status[0.0] == "stockout"
    assert status[5.0] == "at_risk" and status[10.0] == "at_risk"
    assert status[30.0] == "healthy"
    assert status[30.5] == "overstock"
    assert status[-1.0] is None and status[None] is None
    assert [r.c for r in out if r.on_hand == 10.0][0] == 0.5
    assert all(math.isinf(r.inf) for r in out if r.on_hand is not None)
