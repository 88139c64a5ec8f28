"""Orders to place, the history of stock statuses and forecasts that add up."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import ts
from demandflow.models.naive import SeasonalNaive
from demandflow.operators.reconcile import reconcile
from demandflow.operators.replenishment import replenishment_plan
from demandflow.operators.stock_history import status_history
from demandflow.plans.planning import forecast_tree

DAY0 = dt.date(2024, 6, 30)


def plan(spark, demand, policy, on_hand):
    """Orders of one store with given daily demand, (reorder point, order quantity, lead time) and stock."""
    fc = spark.createDataFrame([(1, i + 1, DAY0 + dt.timedelta(days=i + 1), float(y)) for i, y in enumerate(demand)],
                               "store long, step int, ds date, yhat double")
    pol = spark.createDataFrame([(1, *map(float, policy))], "store long, reorder_point double, order_quantity double, lead_time_days double")
    pos = spark.createDataFrame([(1, float(on_hand), True)], "store long, on_hand double, valid boolean")
    rows = replenishment_plan(fc, pol, pos)[0].orderBy("order_ds").collect()
    return [((r.order_ds - DAY0).days, (r.arrival_ds - DAY0).days, r.quantity, r.stock) for r in rows]


def plain_plan(demand, policy, stock):
    point, lot, lead = policy
    open_orders, out = {}, []
    for step, y in enumerate(demand, 1):
        stock = max(stock + open_orders.pop(step, 0) - y, 0)
        position = stock + sum(open_orders.values())
        if position <= point:
            size = point - position if lot == 0 else lot
            while lot and position + size <= point:
                size += lot
            if size:
                due = step + math.ceil(lead)
                open_orders[due] = open_orders.get(due, 0) + size
                out.append((step, due, size, stock))
    return out


def test_orders_are_whole_lots_above_the_reorder_point(spark):
    assert plan(spark, [0], (100, 30, 2), 35) == [(1, 3, 90.0, 35.0)]
    assert plan(spark, [0], (100, 65, 2), 35) == [(1, 3, 130.0, 35.0)]


def test_an_order_still_under_way_counts(spark):
    # The first order lifts the position to 125; it is due on day 6, and until then only its shortfall is ordered again.
    assert plan(spark, [10] * 5, (100, 30, 5), 45) == [(1, 6, 90.0, 35.0), (4, 9, 30.0, 5.0)]


def test_orders_without_lots_are_the_exact_shortfall(spark):
    assert plan(spark, [5, 0, 0], (20, 0, 1), 20) == [(1, 2, 5.0, 15.0)]


def test_plans_equal_a_plain_simulation(spark):
    rng = random.Random(6)
    for _ in range(6):
        demand = [rng.randint(0, 30) for _ in range(42)]
        policy = (rng.randint(0, 200), rng.choice([0, 7, 40, 300]), rng.choice([0.5, 1, 6.2, 50]))
        on_hand = rng.randint(0, 250)
        assert plan(spark, demand, policy, on_hand) == [tuple(map(float, o)) for o in plain_plan(demand, policy, on_hand)]


def test_stores_without_a_usable_count_are_listed(spark):
    fc = spark.createDataFrame([(i, 1, DAY0, 1.0) for i in (1, 2)], "store long, step int, ds date, yhat double")
    pol = spark.createDataFrame([(i, 5.0, 1.0, 1.0) for i in (1, 2)], "store long, reorder_point double, order_quantity double, lead_time_days double")
    pos = spark.createDataFrame([(1, -1.0, False)], "store long, on_hand double, valid boolean")
    orders, left_out = replenishment_plan(fc, pol, pos)
    assert orders.count() == 0
    assert {tuple(r) for r in left_out.collect()} == {(1, "invalid_count"), (2, "missing_count")}


TERMS = ("terms_id long, Store long, lead_time_days double, lead_time_std double, service_level double, ordering_cost double, "
         "holding_cost double, effective_at timestamp, recorded_at timestamp")
COUNTS = "position_id long, Store long, counted_at timestamp, on_hand double"


def history_rows(spark, counts, sales, terms):
    history, left_out = status_history(
        spark.createDataFrame(counts, COUNTS),
        spark.createDataFrame(sales, "store long, ds date, sales double"), spark.createDataFrame(terms, TERMS))
    return {r.position_id: tuple(r) for r in history.collect()}, {r.position_id: r.reason for r in left_out.collect()}


def test_later_terms_sales_and_counts_change_no_status(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    sales = [(1, day(i), 10.0 + i % 3) for i in range(120)]
    terms = [(1, 1, 5.0, 0.0, 0.9, 50.0, 1.0, ts("2024-01-01"), ts("2024-01-01"))]
    counts = [(1, 1, ts("2024-02-01"), 0.0), (2, 1, ts("2024-03-01"), 50.0), (2, 1, ts("2024-03-01"), 50.0), (3, 1, ts("2024-04-01"), 9000.0),
              (4, 1, ts("2024-04-02"), None), (5, 1, ts("2024-04-02"), -1.0), (6, 2, ts("2024-04-02"), 1.0), (7, 1, ts("2024-01-01"), 5.0)]
    before, left_out = history_rows(spark, counts, sales, terms)
    assert [before[i][6:] for i in (1, 2, 3)] == [("stockout", None, False), ("at_risk", "stockout", True), ("overstock", "at_risk", True)]
    assert left_out == {4: "null_count", 5: "negative_count", 6: "no_recent_sales", 7: "no_recent_sales"}
    later = ([*counts, (8, 1, ts("2024-06-01"), 5.0)], [*sales, (1, dt.date(2024, 4, 1), 9e6), (1, day(150), 5e5)],
             [*terms, (2, 1, 60.0, 3.0, 0.99, 1.0, 1.0, ts("2024-04-02"), ts("2024-01-01"))])
    after, _ = history_rows(spark, *later)
    assert {i: after[i] for i in before} == before


def test_terms_in_force_at_the_same_moment_count(spark):
    sales = [(1, dt.date(2024, 1, 1), 10.0)]
    version = lambda i, lead, entered: (i, 1, lead, 0.0, 0.5, 0.0, 1.0, ts("2024-01-05"), ts(entered))
    terms = [version(1, 4.0, "2024-01-02"), version(3, 6.0, "2024-01-03"), version(2, 5.0, "2024-01-03")]
    rows, _ = history_rows(spark, [(1, 1, ts("2024-01-05"), 3.0), (2, 1, ts("2024-01-05", 21), 3.0), (3, 1, ts("2024-01-04"), 3.0)], sales, terms)
    assert rows[1][4] == pytest.approx(60.0)
    assert rows[2][4] == pytest.approx(60.0)
    assert rows[3][4] == pytest.approx(70.0)


def closest_sums(stores, groups, total):
    """A plain weighted least-squares solver over all nodes of a made-up tree; nodes of 0 are fixed at 0."""
    names = sorted(groups)
    free = [i for i, (g, b) in enumerate(stores) if b > 0 and groups[g] > 0 and total > 0]
    rows = [(np.array([float(j == i) for j in free]), stores[i][1]) for i in free]
    rows += [(np.array([float(stores[j][0] == g) for j in free]), groups[g]) for g in names if groups[g] > 0]
    rows += [(np.ones(len(free)), total)]
    weighed = [(a / math.sqrt(b), b / math.sqrt(b)) for a, b in rows if b > 0]
    found = np.linalg.lstsq(np.array([a for a, _ in weighed]), np.array([b for _, b in weighed]), rcond=None)[0]
    out = np.zeros(len(stores))
    out[free] = found
    return out


def test_adjusted_forecasts_add_up_and_are_the_closest(spark):
    rng = random.Random(8)
    stores, groups, totals, want = [], [], [], {}
    for day in range(8):
        ds = DAY0 + dt.timedelta(days=day)
        below = [(rng.choice("abc"), rng.choice([0.0, rng.uniform(1, 90)])) for _ in range(12)]
        above = {g: 0.0 if day == 2 and g == "b" else rng.uniform(50, 300) for g in {g for g, _ in below}}
        top = rng.uniform(100, 900)
        if day == 0:  # adds up already
            above = {g: sum(b for h, b in below if h == g) for g in above}
            top = sum(above.values())
        stores += [(i, g, ds, b) for i, (g, b) in enumerate(below)]
        groups += [(g, ds, b) for g, b in above.items()]
        totals.append((ds, top))
        want[ds] = [b for _, b in below] if day == 0 else closest_sums(below, above, top)
    rows = reconcile(spark.createDataFrame(stores, "series long, group string, ds date, yhat double"),
                     spark.createDataFrame(groups, "group string, ds date, yhat double"),
                     spark.createDataFrame(totals, "ds date, yhat double")).collect()
    for ds, values in want.items():
        level = [[r for r in rows if r.ds == ds and r.level == k] for k in range(3)]
        single = {int(r.series): r.yhat for r in level[2]}
        assert [single[i] for i in range(12)] == pytest.approx(list(values), abs=1e-6)
        assert sum(r.yhat for r in level[1]) == pytest.approx(sum(single.values()))
        assert [r.yhat for r in level[0]] == pytest.approx([sum(single.values())])
        for r in level[1]:
            assert r.yhat == pytest.approx(sum(single[i] for i, g, d, _ in stores if d == ds and g == r.group))


def test_only_trading_stores_take_part_in_the_tree(spark):
    span = lambda store, first, n: [(store, dt.date(2024, 1, 1) + dt.timedelta(days=first + i), float(5 + store + i % 7)) for i in range(n)]
    panel = spark.createDataFrame([*span(1, 0, 100), *span(2, 0, 90), *span(3, 0, 60), *span(4, 80, 20)], "store long, ds date, y double")
    formats = spark.createDataFrame([(1, "a"), (3, "a"), (4, "a")], "store long, group string")
    found = forecast_tree(panel, formats, SeasonalNaive(), horizon=10)
    assert {(r.level, r.group, r.series) for r in found.collect()} == {(0, None, None), (1, "a", None), (1, "unknown", None), (2, "a", "1"), (2, "unknown", "2")}
    days = found.groupBy("level").agg(F.count_distinct("ds").alias("n"), F.min("ds").alias("first")).collect()
    assert {(r.n, r.first) for r in days} == {(10, dt.date(2024, 4, 10))}
