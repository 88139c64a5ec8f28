"""Hold-out accuracy of the learned models on the given tables: the last 42 days of every store are
held out and pooled WAPE is compared with the seasonal-naive forecast on the same days."""

import os

import pytest
from pyspark.sql import functions as F

from demandflow.models.additive import AdditiveModel
from demandflow.models.naive import SeasonalNaive
from demandflow.models.sarima import SeasonalArima
from demandflow.operators import backtest
from demandflow.plans.inputs import Inputs


@pytest.fixture(scope="module")
def panel(spark, data_root):
    return Inputs(spark, os.path.join(data_root, "sf0.01")).panel.select("store", "ds", "y").cache()


def _wape(panel, model):
    p = backtest.backtest_predictions(panel, model, 1, 42)
    return p.agg((100 * F.sum(F.abs(F.col("yhat") - F.col("y"))) / F.sum(F.abs("y"))).alias("w")).first().w


@pytest.fixture(scope="module")
def naive_wape(panel):
    return _wape(panel, SeasonalNaive())


@pytest.mark.parametrize("make", [SeasonalArima, AdditiveModel], ids=["sarima", "prophet"])
def test_within_ten_percent_of_naive(panel, naive_wape, make):
    assert _wape(panel, make()) <= 1.1 * naive_wape


def test_planned_promotions_raise_forecasts(spark, data_root):
    from demandflow.operators import horizon
    from demandflow.plans import forecasting

    path = os.path.join(data_root, "sf0.01")
    fc = forecasting.forecast_with_regressors(spark, path)
    inp = Inputs(spark, path)
    plan = horizon.future_regressors(horizon.future_calendar(inp.panel, 42), inp.calendar).select("store", "step", "promo")
    rows = fc.join(plan, ["store", "step"]).withColumn("dow", F.weekday("ds"))
    means = rows.groupBy("dow").pivot("promo", [0.0, 1.0]).agg(F.avg("yhat")).collect()
    paired = [(r["0.0"], r["1.0"]) for r in means if r["0.0"] is not None and r["1.0"] is not None]
    assert paired and sum(p > q for q, p in paired) > len(paired) / 2
    bad = fc.filter((F.col("yhat") < 0) | (F.col("yhat_lower") > F.col("yhat")) | (F.col("yhat") > F.col("yhat_upper"))).count()
    assert bad == 0
