"""Jobs that write and maintain tables: the curated table, merges of new reports and published alerts.

Tables go to a fresh folder under the session's shared checkpoint folder
unless the caller names one.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.functions.dates import month_label, utc_date
from demandflow.plans.inputs import Inputs
from demandflow.plans.queries import stock_alert_table
from demandflow.sources import curated_table, sql_table
from demandflow.session import work_dir

log = logging.getLogger(__name__)

MERGE_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def read_curated_checked(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Curate the feed into the curated table, then read it back with its checks."""
    inp = Inputs(spark, data_dir)
    path = table_path or work_dir(spark, "curated")
    curated_table.curate_to_table(inp.reports, inp.master, path)
    return curated_table.read_curated(spark, path)


def report_batches(reports: DataFrame, cutoff: dt.datetime = MERGE_CUTOFF) -> list[tuple[dt.datetime, dt.datetime]]:
    """Start and end of each month in which reports were sent at or after the cutoff, in order: one merge batch each."""
    later = reports.filter(F.col("sent_at") >= F.lit(cutoff)).select(month_label(utc_date(F.col("sent_at"))).alias("m"))
    starts = [dt.datetime.strptime(r["m"], "%Y-%m").replace(tzinfo=dt.timezone.utc) for r in later.distinct().orderBy("m").collect()]
    return [(max(s, cutoff), (s + dt.timedelta(days=32)).replace(day=1)) for s in starts]


def merge_new_reports(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Build the table from reports sent before the cutoff, then merge every later month as a batch.

    After the last batch the table equals a full curation of the whole feed.
    """
    inp = Inputs(spark, data_dir)
    path = table_path or work_dir(spark, "curated-merged")
    quarantine = f"{path}_quarantine"
    reports, stores = inp.reports, inp.master
    curated_table.curate_to_table(reports.filter(F.col("sent_at") < F.lit(MERGE_CUTOFF)), stores, path)
    for start, end in report_batches(reports):
        batch = reports.filter((F.col("sent_at") >= F.lit(start)) & (F.col("sent_at") < F.lit(end)))
        curated_table.merge_reports(spark, batch, stores, path, quarantine, batch_id=f"{start:%Y-%m}")
    return curated_table.read_curated(spark, path)


def publish_alerts_table(spark: SparkSession, data_dir: str, table: str = "stock_alerts",
                         location: str | None = None, url: str | None = None) -> DataFrame:
    """Publish the stock alert table (replace mode) and return the whole table read back."""
    alerts = stock_alert_table(Inputs(spark, data_dir))
    where = None if url else (location or work_dir(spark, "published-alerts"))
    rows = sql_table.publish_table(alerts, table, "replace", url=url, location=where)
    log.info("published %d rows to %s", rows, table)
    return sql_table.read_table(spark, table, url=url)
