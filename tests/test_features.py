"""Calendar, lag and rolling features and training-row rules at their edges."""

import datetime as dt

import pytest

from builders import panel_df, series_rows
from demandflow.operators import features, horizon, series


def test_iso_weeks_at_year_ends(spark):
    rows = series_rows(1, "2015-12-30", [1] * 5) + series_rows(2, "2014-12-28", [1] * 3)
    got = {(r.store, r.ds): r for r in features.calendar_features(panel_df(spark, rows)).collect()}
    assert got[(1, dt.date(2016, 1, 1))].week == 53
    assert got[(2, dt.date(2014, 12, 29))].week == 1
    sun = got[(2, dt.date(2014, 12, 28))]
    assert (sun.dow, sun.is_weekend, sun.doy) == (6, 1, 362)


def test_lags_and_rolling_means(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", range(1, 41)))
    rows = {r.ds.toordinal() - dt.date(2024, 1, 1).toordinal(): r for r in features.feature_table(p).collect()}
    assert rows[6].roll_7 is None and rows[7].roll_7 == pytest.approx(4.0)
    assert rows[27].roll_28 is None and rows[28].roll_28 == pytest.approx(14.5)
    assert rows[0].lag_1 is None and rows[1].lag_1 == 1.0 and rows[28].lag_28 == 1.0 and rows[27].lag_28 is None


def test_rolling_means_of_any_windows_skip_frames_with_unknown_demand(spark):
    values = [1.5, 2.0, None, 4.0, 8.0, 16.0, 32.0, 64.0]
    days = [(1, dt.date(2024, 1, 1 + i), v) for i, v in enumerate(values)]
    p = spark.createDataFrame(days, "store long, ds date, y double")
    got = features.with_rolling(p, ["store"], [2, 4]).orderBy("ds").collect()
    assert [r.roll_2 for r in got] == [None, None, 1.75, None, None, 6.0, 12.0, 24.0]
    assert [r.roll_4 for r in got] == [None] * 7 + [15.0]


def test_training_rows_need_thirty_days(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", range(29)) + series_rows(2, "2024-01-01", range(30)))
    out = features.training_rows(features.feature_table(p)).collect()
    assert {r.store for r in out} == {2}
    assert len(out) == 2


def test_trend_uses_partial_frames(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", [3, 6, 9]))
    assert [r.trend_30 for r in series.demand_trend(p).orderBy("ds").collect()] == [3.0, 4.5, 6.0]


def test_replay_fills_only_available_steps(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", [1, 2, 3], promo=[1, 0, 1]))
    got = [(r.step, r.ds, r.promo) for r in horizon.replay_regressors(p, 5).orderBy("step").collect()]
    assert got == [(1, dt.date(2024, 1, 4), 1.0), (2, dt.date(2024, 1, 5), 0.0), (3, dt.date(2024, 1, 6), 1.0)]


def test_future_regressors_report_gaps(spark):
    p = panel_df(spark, series_rows(1, "2024-01-01", [1, 2]))
    plan = spark.createDataFrame([(1, dt.date(2024, 1, 3), 1, "0", None), (1, dt.date(2024, 1, 3), 1, "0", None),
                                  (1, dt.date(2024, 1, 4), 0, "a", 1)],
                                 "Store long, Date date, Promo int, StateHoliday string, SchoolHoliday int")
    fut = horizon.future_regressors(horizon.future_calendar(p, 3), plan)
    got = {r.step: (r.promo, r.school_holiday, r.state_holiday, r.covered) for r in fut.collect()}
    assert got == {1: (1.0, None, 0.0, True), 2: (0.0, 1.0, 1.0, True), 3: (None, None, None, False)}
    gaps = horizon.uncovered_stores(fut).first()
    assert gaps.store == 1 and gaps.n_uncovered == 2


def test_a_well_compressed_calendar_is_not_broadcast(spark, tmp_path):
    """Millions of planned days take a few MB on disk; only their rows tell how much memory they need."""
    spark.range(1, 2001).selectExpr("id as Store", "explode(sequence(date'2024-01-01', date'2024-02-11')) as Date", "1 as Promo",
                                    "'0' as StateHoliday", "0 as SchoolHoliday").write.parquet(f"{tmp_path}/plan")
    plan = spark.read.parquet(f"{tmp_path}/plan")
    p = panel_df(spark, series_rows(1, "2023-12-30", [1, 2]))
    fut = horizon.future_regressors(horizon.future_calendar(p, 42), plan)
    assert "BroadcastHashJoin" not in fut._jdf.queryExecution().executedPlan().toString()
    assert fut.filter("covered").count() == 42
