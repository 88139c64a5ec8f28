"""Approximate reports against exact answers computed on DuckDB: ranks within 1% and counts within 5%."""

import os

import numpy as np
import pytest

from compare import duck
from demandflow.plans import queries as Q
from demandflow.plans import reference_sql as R


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.01")
    return path, duck(path)


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    """Some rank (1..n) of ``got`` among ``values`` lies within 0.01*n of q*n."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    if lo > hi:
        return False
    target, tol = q * n, 0.01 * n
    return not (hi < target - tol or lo > target + tol)


def test_demand_quantiles(spark, folder):
    path, con = folder
    got = Q.demand_quantiles(spark, path).toPandas().set_index("store")
    rows = con.execute(R._with() + "SELECT store, sales FROM curated WHERE open = 1 AND sales > 0").df()
    for store, g in rows.groupby("store"):
        r = got.loc[store]
        vals = g["sales"].to_numpy()
        assert r.n_days == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q), (store, col)


def test_report_latency_quantiles(spark, folder):
    path, con = folder
    got = Q.report_latency_quantiles(spark, path).toPandas().set_index("month")
    rows = con.execute(R._with() + """
        SELECT strftime(ds, '%Y-%m') AS month,
               (epoch_us(sent_at) - epoch_us(CAST(ds AS TIMESTAMP))) / 3600e6 AS h
        FROM (SELECT DISTINCT * FROM valid)""").df()
    for month, g in rows.groupby("month"):
        r = got.loc[month]
        vals = g["h"].to_numpy()
        assert r.n_reports == len(vals)
        assert r.max_hours == pytest.approx(vals.max())
        assert _rank_ok(vals, r.p50_hours, 0.5) and _rank_ok(vals, r.p95_hours, 0.95)


def test_approx_distinct_stores(spark, folder):
    path, con = folder
    got = Q.approx_distinct_stores_daily(spark, path).toPandas().set_index("ds")
    exact = con.execute(R._with() + "SELECT ds, count(DISTINCT Store) AS n FROM valid GROUP BY ds").df().set_index("ds")
    assert len(got) == len(exact)
    joined = exact.join(got)
    assert (np.abs(joined["n_stores"] - joined["n"]) <= 0.05 * joined["n"]).all()
