"""Gap filling, totals, tails and recent-demand statistics on hand-made series."""

import datetime as dt

import pytest

from builders import panel_df, series_rows
from demandflow.operators import series

D = dt.date


def _curated(spark, rows):
    return spark.createDataFrame(
        rows, "store long, ds date, sales double, promo tinyint, school_holiday tinyint, state_holiday tinyint")


def test_gap_fill_uses_each_series_own_span(spark):
    cur = _curated(spark, [(1, D(2024, 1, 1), 5.0, 1, 0, 0), (1, D(2024, 1, 4), 7.0, 0, 1, 1), (2, D(2024, 1, 3), 2.0, 0, 0, 0)])
    out = sorted(series.demand_panel(cur).collect())
    assert [(r.store, r.ds.day, r.y, r.promo) for r in out] == [
        (1, 1, 5.0, 1.0), (1, 2, 0.0, 0.0), (1, 3, 0.0, 0.0), (1, 4, 7.0, 0.0), (2, 3, 2.0, 0.0)]
    assert out[3].school_holiday == 1.0 and out[3].state_holiday == 1.0


def test_total_series_means_and_fill(spark):
    cur = _curated(spark, [(1, D(2024, 1, 1), 5.0, 1, 0, 0), (2, D(2024, 1, 1), 3.0, 0, 1, 1), (1, D(2024, 1, 3), 4.0, 1, 1, 0)])
    out = sorted(series.total_series(cur).collect())
    assert [(r.ds.day, r.y, r.promo, r.school_holiday, r.state_holiday) for r in out] == [
        (1, 8.0, 0.5, 0.5, 1.0), (2, 0.0, 0.0, 0.0, 0.0), (3, 4.0, 1.0, 1.0, 0.0)]


def test_tail_keeps_latest_days(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", range(10)) + series_rows(2, "2024-02-01", [1, 2]))
    out = sorted((r.store, r.y) for r in series.series_tail(p, 3).collect())
    assert out == [(1, 7.0), (1, 8.0), (1, 9.0), (2, 1.0), (2, 2.0)]


def test_demand_stats_edge_cases(spark):
    rows = (series_rows(1, "2024-01-01", [0] * 5)                  # no selling day
            + series_rows(2, "2024-01-01", [0, 0, 4, 0])           # one selling day
            + series_rows(3, "2024-01-01", [10] * 100 + [2, 4, 0])  # window of 3 days
            )
    p = panel_df(spark, rows)
    got = {r.store: r for r in series.demand_stats(p, window=3).collect()}
    assert (got[1].avg_daily_demand, got[1].demand_std, got[1].n_selling_days) == (0.0, 0.0, 0)
    assert (got[2].avg_daily_demand, got[2].demand_std, got[2].n_selling_days) == (4.0, 0.0, 1)
    assert got[3].avg_daily_demand == 3.0 and got[3].demand_std == pytest.approx(2 ** 0.5)


def test_stats_on_sparse_rows_equal_stats_on_panel(spark):
    cur = _curated(spark, [(1, D(2024, 1, d), float(d % 3), 0, 0, 0) for d in (1, 2, 5, 9, 10, 11, 20)])
    dense = sorted(series.demand_stats(series.demand_panel(cur), window=10).collect())
    sparse = sorted(series.demand_stats(cur, window=10, value="sales").collect())
    assert dense == sparse


def test_completeness_and_catalog(spark):
    cur = _curated(spark, [(1, D(2024, 1, d), 1.0, 0, 0, 0) for d in (1, 2, 5, 6, 10)])
    r = series.data_completeness(cur).first()
    assert (r.n_rows, r.n_missing, r.longest_gap) == (5, 5, 3)
    c = series.series_catalog(cur).first()
    assert (c.first_ds, c.last_ds, c.n_rows) == (D(2024, 1, 1), D(2024, 1, 10), 5)


def test_top_series_breaks_ties_by_key(spark):
    cur = _curated(spark, [(s, D(2024, 1, 1), v, 0, 0, 0) for s, v in [(5, 10.0), (3, 10.0), (9, 30.0), (1, 1.0)]])
    got = [(r.store, r.rank) for r in series.top_series(cur, 3).orderBy("rank").collect()]
    assert got == [(9, 1), (3, 2), (5, 3)]


def test_weekday_profile_lists_all_days(spark):
    cur = spark.createDataFrame([(1, 2.0), (1, 4.0), (3, 5.0), (9, 100.0)], "day_of_week tinyint, sales double")
    got = {r.day_of_week: r.avg_sales for r in series.weekday_profile(cur).collect()}
    assert got == {1: 3.0, 2: 0.0, 3: 5.0, 4: 0.0, 5: 0.0, 6: 0.0, 7: 0.0}
