"""Curation of the report feed on hand-made rows with the feed's known faults."""

import datetime as dt

import pytest

from builders import master_df, report, reports_df, ts
from demandflow.errors import MissingInputError
from demandflow.operators import curate
from demandflow.sources.raw import read_csv, read_parquet
from demandflow.sources.schemas import CURATED_COLUMNS, STORE_REPORTS


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        report(1, 1, "2024-01-01", 100, ts("2024-01-01", 12), dow=1, customers=5),
        report(2, 1, "2024-01-01", 250, ts("2024-01-01", 21), dow=1, customers=None),   # closing report wins
        report(2, 1, "2024-01-01", 250, ts("2024-01-01", 21), dow=1, customers=None),   # exact re-delivery
        report(3, 1, "2024-01-02", 80, ts("2024-01-03", 9), dow=5, open_=None, holiday="a"),  # weekday kept as sent
        report(4, 1, "2024-01-02", 90, ts("2024-01-03", 9), dow=5, holiday="A"),        # same time, larger id wins
        report(5, 2, "2024/01/01", 10, ts("2024-01-01")),                                # bad layout
        report(6, 2, "2024-01-01 ", 10, ts("2024-01-01")),                               # trailing blank
        report(7, 2, "", 10, ts("2024-01-01")),                                          # empty
        report(8, 2, "2023-02-29", 10, ts("2023-03-01")),                                # not a real day
        report(9, 2, "2024-01-05", None, ts("2024-01-05")),                              # null sales
        report(10, 2, "2024-01-06", -4, ts("2024-01-06")),                               # negative sales
        report(11, 2, "2024-01-07", 0, ts("2024-01-07"), open_=0, holiday=None),         # closed day
        report(12, 3, "2024-01-07", 7, ts("2024-01-07"), holiday="c"),                   # store without master row
        report(13, 2, "2024-01-07", 5, ts("2024-01-01")),                                # sent earlier: loses
    ]
    return reports_df(spark, rows)


@pytest.fixture(scope="module")
def stores(spark):
    return master_df(spark, [(1, " A", "a", 100.0), (2, "b", "c", None)])


def test_one_row_per_store_and_date(feed, stores):
    out = {(r.store, r.ds): r for r in curate.curate_sales(feed, stores).collect()}
    assert set(out) == {(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 2)), (2, dt.date(2024, 1, 7)), (3, dt.date(2024, 1, 7))}
    first = out[(1, dt.date(2024, 1, 1))]
    assert first.sales == 250.0 and first.customers is None
    second = out[(1, dt.date(2024, 1, 2))]
    assert second.sales == 90.0 and second.day_of_week == 5 and second.state_holiday == 1 and second.open == 1
    closed = out[(2, dt.date(2024, 1, 7))]
    assert closed.sales == 0.0 and closed.open == 0 and closed.state_holiday == 0
    assert out[(3, dt.date(2024, 1, 7))].store_type is None
    assert first.store_type == " A"


def test_curated_schema(feed, stores):
    df = curate.curate_sales(feed, stores)
    assert df.columns == CURATED_COLUMNS
    types = dict(df.dtypes)
    assert types["store"] == "bigint" and types["day_of_week"] == "tinyint" and types["sales"] == "double"


def test_quarantine_reasons(feed):
    got = {r.report_id: r.reason for r in curate.quarantine_reports(feed).collect()}
    assert got == {5: "bad_date", 6: "bad_date", 7: "bad_date", 8: "bad_date", 9: "null_sales", 10: "negative_sales"}


def test_result_ignores_row_order(feed, stores):
    a = sorted(curate.curate_sales(feed, stores).collect())
    b = sorted(curate.curate_sales(feed.repartition(7).orderBy("sent_at", ascending=False), stores).collect())
    assert a == b


def test_missing_input_is_an_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_parquet(spark, str(tmp_path / "absent.parquet"), STORE_REPORTS)
    with pytest.raises(MissingInputError):
        read_csv(spark, str(tmp_path / "absent.csv"), STORE_REPORTS)


def test_csv_binds_columns_by_name(spark, tmp_path):
    path = tmp_path / "train.csv"
    header = "sent_at,Date,Store,Sales,Extra,report_id,DayOfWeek,Customers,Open,Promo,StateHoliday,SchoolHoliday\n"
    path.write_text(header + "2024-01-01 20:00:00,2024-01-01,4,55,x,1,1,3,1,0,0,0\n")
    df = read_csv(spark, str(path), STORE_REPORTS)
    r = df.first()
    assert df.columns == [f.name for f in STORE_REPORTS.fields]
    assert r.Store == 4 and r.Sales == 55 and r.Date == "2024-01-01"


def test_reports_are_dealt_out_before_they_are_sorted(spark, feed, capsys):
    curate.latest_report_per_day(curate.valid_reports(feed)).explain()
    plan = capsys.readouterr().out
    at_the_scan = plan.rsplit("Exchange", 1)[1]
    assert "Window" in plan and "Sort" not in at_the_scan and "Window" not in at_the_scan
