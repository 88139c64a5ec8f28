"""The curated table on disk, keyed upserts, published tables and CSV reports."""

import datetime as dt

import pytest

from builders import master_df
from demandflow.errors import InvalidArgumentError
from demandflow.sources import  sql_table
from demandflow.sources.reports_csv import cached_csv_report
from demandflow.sources.schemas import CURATED_COLUMNS


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CURATED_COLUMNS).collect())


@pytest.fixture()
def stores(spark):
    return master_df(spark, [(1, "a", "a", 10.0), (2, "b", "c", 20.0)])


def test_publish_modes(spark, tmp_path):
    df = spark.createDataFrame([(1, "at_risk"), (2, "healthy")], "store long, status string")
    name = "published_for_test"
    loc = str(tmp_path / "published")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert sql_table.publish_table(df, name, "replace", location=loc) == 2
    assert sql_table.publish_table(df, name, "append", location=loc) == 2
    assert sql_table.read_table(spark, name).count() == 4
    with pytest.raises(Exception):
        sql_table.publish_table(df, name, "fail", location=loc)
    assert sql_table.read_table(spark, name).count() == 4
    assert sql_table.publish_table(df, name, "replace", location=loc) == 2
    assert sorted(tuple(r) for r in sql_table.read_table(spark, name).collect()) == [(1, "at_risk"), (2, "healthy")]
    with pytest.raises(InvalidArgumentError):
        sql_table.publish_table(df, name, "upsert")
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_csv_report_is_reused_per_configuration(spark, tmp_path):
    calls = []

    def compute():
        calls.append(1)
        return spark.createDataFrame([("a", 1.5, 3)], "model string, wape double, n long")

    base = str(tmp_path / "reports")
    a = cached_csv_report(spark, "board", {"h": 42, "f": 4}, compute, base)
    b = cached_csv_report(spark, "board", {"h": 42, "f": 4}, compute, base)
    cached_csv_report(spark, "board", {"h": 28, "f": 3}, compute, base)
    assert len(calls) == 2
    assert a.dtypes == b.dtypes == [("model", "string"), ("wape", "double"), ("n", "bigint")]
    assert b.first().wape == 1.5


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "k long, version long, value string, part string")
