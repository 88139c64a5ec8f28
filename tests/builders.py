"""Small hand-made input tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from demandflow.sources.schemas import STORE_MASTER, STORE_REPORTS

UTC = dt.timezone.utc


def ts(day: str, hour: int = 20, minute: int = 0) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, minute, tzinfo=UTC)


def report(rid, store, date, sales, sent, *, dow=1, customers=10, open_=1, promo=0, holiday="0", school=0):
    return (rid, store, dow, date, sales, customers, open_, promo, holiday, school, sent)


def reports_df(spark, rows):
    return spark.createDataFrame(rows, STORE_REPORTS)


def master_df(spark, rows):
    full = [(s, t, a, d, None, None, 0, None, None, None) for s, t, a, d in rows]
    return spark.createDataFrame(full, STORE_MASTER)


def series_rows(store, start: str, values, promo=None):
    d0 = dt.date.fromisoformat(start)
    return [(store, d0 + dt.timedelta(days=i), float(v), float(promo[i]) if promo else 0.0, 0.0, 0.0)
            for i, v in enumerate(values)]


def panel_df(spark, rows):
    return spark.createDataFrame(rows, "store long, ds date, y double, promo double, school_holiday double, state_holiday double")
