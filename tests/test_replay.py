"""Past demand replayed under reorder policies, and the choice of each series' best model. All series are made up for the tests."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from demandflow.functions.normal import z_value
from demandflow.models.base import ForecastModel, forecast_frame
from demandflow.operators.forecast_policies import forecast_policies
from demandflow.operators.policy_replay import replay_policies

DAY0 = dt.date(2023, 1, 2)


def panel(spark, series):
    rows = [(store, DAY0 + dt.timedelta(days=i), float(y)) for store, values in series.items() for i, y in enumerate(values)]
    return spark.createDataFrame(rows, "store long, ds date, y double")


def plain_replay(values, level):
    """One store's last year, day by day."""
    sold = [y for y in values[-455:-365] if y > 0]
    mu, sd = statistics.mean(sold), statistics.stdev(sold) if len(sold) > 1 else 0.0
    point, lot = 7 * mu + z_value(level) * sd * math.sqrt(7), math.sqrt(2 * 365 * mu * 50)
    stock, due, short, lost, held, placed = point + lot, {}, 0, 0.0, 0.0, 0
    for day, y in enumerate(values[-365:]):
        stock += due.pop(day, 0)
        short, lost = short + (y > stock), lost + max(y - stock, 0)
        stock = max(stock - y, 0)
        held += stock
        position = stock + sum(due.values())
        if position <= point:
            due[day + 7] = lot * (math.floor((point - position) / lot) + 1)
            placed += 1
    return short, lost, 1 - lost / sum(values[-365:]) if sum(values[-365:]) else None, held / 365, placed


def test_replays_equal_a_plain_simulation(spark):
    rng = random.Random(3)
    series = {
        1: [rng.choice([0, rng.randint(20, 60)]) for _ in range(500)],
        2: [rng.randint(1, 9) * (1 + i // 200) for i in range(455)],
        3: [5] * 90 + [0] * 365,
        4: [0] * 90 + [5] * 365,
        5: [5] * 454,
    }
    rows = replay_policies(panel(spark, series)).collect()
    assert {r.store for r in rows} == {1, 2, 3} and len(rows) == 12
    for r in rows:
        want = plain_replay(series[r.store], r.service_level)
        assert (r.stockout_days, r.n_orders) == (want[0], want[4])
        assert (r.lost_demand, r.fill_rate, r.avg_stock) == pytest.approx((want[1], want[2], want[3]))


def test_no_replayed_day_changes_the_policy(spark):
    quiet, busy = ([10 + i % 3 for i in range(90)] + [y] * 365 for y in (1, 1000))
    rows = {(r.store, r.service_level): r for r in replay_policies(panel(spark, {1: quiet, 2: busy})).collect()}
    assert rows[1, 0.9].stockout_days == 0 and rows[1, 0.9].avg_stock > 0
    assert rows[2, 0.9].fill_rate < 0.5 and rows[2, 0.99].fill_rate >= rows[2, 0.9].fill_rate


class Level(ForecastModel):
    """Forecasts the mean of the last four weeks, and fails for the series given."""

    name = "level"

    def __init__(self, fails=()):
        self.fails = list(fails)

    def forecast(self, train, keys, horizon, future=None):
        last = train.groupBy(*keys).agg(F.max("ds").alias("last"), F.avg("y").alias("yhat")).filter(~F.col("store").isin(self.fails))
        steps = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
        return forecast_frame(steps.select(*keys, "step", F.date_add("last", F.col("step")).alias("ds"), "yhat",
                                           F.col("yhat").alias("yhat_lower"), F.col("yhat").alias("yhat_upper")), keys, self.name)


def test_policies_follow_the_forecast_over_the_lead_time(spark):
    ahead = [(s, "m", d + 1, float(y), e) for s, e, values in ((1, 3.0, [10] * 2 + [40] * 40), (2, None, [4] * 42), (3, 1.0, [0] * 42), (4, 1.0, [5] * 42))
             for d, y in enumerate(values)]
    forecast = spark.createDataFrame(ahead, "store long, model string, step int, yhat double, error_std double")
    errors = spark.createDataFrame([(1, 9.0), (2, 2.0)], "store long, residual_std double")
    terms = spark.createDataFrame([(1, 2.5, 1.0, 0.5, 10.0, 2.0, True), (4, -1.0, 0.0, 0.9, 1.0, 1.0, False)],
                                  "store long, lead_time_days double, lead_time_std double, service_level double, ordering_cost double, holding_cost double, valid boolean")
    sized, left_out = forecast_policies(forecast, errors, terms)
    rows = {r.store: r for r in sized.collect()}
    assert {tuple(r) for r in left_out.collect()} == {(3, "no_demand_ahead"), (4, "invalid_terms")}
    assert rows[1].lead_time_demand == pytest.approx(2.5 * 20) and rows[1].safety_stock == pytest.approx(0, abs=1e-6)
    assert rows[1].order_quantity == pytest.approx(math.sqrt(2 * 365 * (1620 / 42) * 10 / 2))
    assert rows[2].error_std == 2.0 and rows[2].reorder_point == pytest.approx(28 + z_value(0.95) * 2 * math.sqrt(7))
