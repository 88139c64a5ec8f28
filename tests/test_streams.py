"""Streams over hand-made landed files: stop, land more, restart, and compare with batch results."""

import datetime as dt

import pytest

from builders import report, reports_df, ts
from demandflow.operators import feeds, policies
from demandflow.sources.schemas import STOCK_POSITIONS
from demandflow.streaming import alerts_stream


def _land(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def feed_parts(spark):
    a = [report(1, 1, "2024-01-01", 5, ts("2024-01-01", 10)), report(2, 1, "2024-01-01", 8, ts("2024-01-01", 11)),
         report(3, 2, "2024-01-01", 3, ts("2024-01-02", 1)), report(4, 2, "2024-01-0x", 3, ts("2024-01-02", 2))]
    b = [report(5, 1, "2024-01-01", 9, ts("2024-02-10")),   # restated 40 days later
         report(2, 1, "2024-01-01", 8, ts("2024-01-01", 11)),  # re-delivery
         report(6, 1, "2024-01-02", 4, ts("2024-01-02", 10))]
    return reports_df(spark, a), reports_df(spark, b)


def test_alert_stream_keeps_latest_count(spark, tmp_path):
    pol = spark.createDataFrame([(1, 10.0, 2.0, 5.0, 75.0, 100.0, 275.0), (2, 5.0, 1.0, 2.0, 37.0, 70.0, 177.0)],
                                "store long, avg_daily_demand double, demand_std double, safety_stock double, "
                                "reorder_point double, order_quantity double, overstock_threshold double")
    def t(day):
        return dt.datetime(2024, 6, day, tzinfo=dt.timezone.utc)

    first = spark.createDataFrame([(1, 1, t(20), 50.0), (2, 2, t(10), 500.0), (3, 9, t(10), 1.0)], STOCK_POSITIONS)
    late_old = spark.createDataFrame([(4, 1, t(5), 0.0), (1, 1, t(20), 50.0), (5, 1, t(20), 120.0)], STOCK_POSITIONS)
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _land(first, f"{landing}/f0")
    _run(alerts_stream.start_alert_stream(spark, f"{landing}/*", pol, state, ckpt))
    _land(late_old, f"{landing}/f1")
    _run(alerts_stream.start_alert_stream(spark, f"{landing}/*", pol, state, ckpt))
    got = {r.store: (r.on_hand, r.status) for r in alerts_stream.read_alerts(spark, state).collect()}
    want = policies.classify(pol, feeds.latest_positions(first.unionByName(late_old)))
    assert got == {r.store: (r.on_hand, r.status) for r in want.collect()}
    assert got[1] == (120.0, "healthy") and got[2] == (500.0, "overstock") and 3 not in got
