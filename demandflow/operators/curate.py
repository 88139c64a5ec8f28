"""Curation of the raw daily sales report feed.

The feed holds exact re-deliveries, intraday running totals, restatements
sent days later and malformed rows. Curation keeps, per store and business
date, the valid report sent last, attaches the store dimension and casts to
the twelve curated columns. Rejected reports go to a quarantine table with
the first rule they break.

Scale: the latest report per (store, date) is a ``row_number() = 1`` window.
Reports are dealt out by (store, date) before any sort, which spreads even a
store holding a third of all rows over its days. A feed packs millions of rows
into a few MB of Parquet, so a sort right at the scan would not fit in memory.
Exact copies share a report id and every column, so they never change which
report wins and need no separate de-duplication shuffle here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions.dates import strict_date

REJECT_REASONS = ["bad_date", "null_sales", "negative_sales"]
VERSION_COLUMNS = ["sent_at", "report_id"]


def reject_reason(reports: DataFrame) -> Column:
    """First rule a report breaks, in order: bad date, null sales, negative sales; NULL if valid."""
    return (
        F.when(strict_date(F.col("Date")).isNull(), F.lit("bad_date"))
        .when(F.col("Sales").isNull(), F.lit("null_sales"))
        .when(F.col("Sales") < 0, F.lit("negative_sales"))
    )


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per report id; rows sharing a report id are copies."""
    return reports.dropDuplicates(["report_id"])


def valid_reports(reports: DataFrame) -> DataFrame:
    """Reports that pass validation, with the parsed business date as ``ds``."""
    return reports.withColumn("ds", strict_date(F.col("Date"))).filter(
        F.col("ds").isNotNull() & F.col("Sales").isNotNull() & (F.col("Sales") >= 0)
    )


def quarantine_reports(reports: DataFrame) -> DataFrame:
    """One row per rejected report id with the reason it was rejected.

    Copies share every column and so the reason; rejected rows are picked
    first and only those are de-duplicated, so valid reports never shuffle.
    """
    rejected = reports.withColumn("reason", reject_reason(reports)).filter(F.col("reason").isNotNull())
    return (
        distinct_reports(rejected)
        .select(
            "report_id",
            F.col("Store").alias("store"),
            F.col("Date").alias("raw_date"),
            F.col("Sales").alias("sales"),
            "sent_at",
            "reason",
        )
    )


def latest_report_per_day(valid: DataFrame) -> DataFrame:
    """Per store and date, the valid report with the latest ``sent_at``; ties go to the larger id."""
    w = Window.partitionBy("Store", "ds").orderBy(F.col("sent_at").desc(), F.col("report_id").desc())
    return valid.repartition("Store", "ds").withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def curated_columns(enriched: DataFrame, *, keep_version: bool = False) -> list[Column]:
    cols = [
        F.col("Store").alias("store"),
        F.col("ds"),
        F.col("DayOfWeek").cast("tinyint").alias("day_of_week"),
        F.col("Sales").cast("double").alias("sales"),
        F.col("Customers").cast("double").alias("customers"),
        F.coalesce(F.col("Open"), F.lit(1)).cast("tinyint").alias("open"),
        F.col("Promo").cast("tinyint").alias("promo"),
        F.when(F.coalesce(F.col("StateHoliday"), F.lit("0")) == "0", 0).otherwise(1).cast("tinyint").alias("state_holiday"),
        F.col("SchoolHoliday").cast("tinyint").alias("school_holiday"),
        F.col("StoreType").alias("store_type"),
        F.col("Assortment").alias("assortment"),
        F.col("CompetitionDistance").alias("competition_distance"),
    ]
    if keep_version:
        cols += [F.col(c) for c in VERSION_COLUMNS]
    return cols


def enrich(latest: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join of the store dimension; reports of unknown stores keep NULL attributes.

    The dimension has one row per store. Spark broadcasts it while its
    estimated size stays under ``spark.sql.autoBroadcastJoinThreshold`` and
    switches to a sort-merge join beyond that.
    """
    dim = stores.select("Store", "StoreType", "Assortment", "CompetitionDistance")
    return latest.join(dim, "Store", "left")


def curate_sales(reports: DataFrame, stores: DataFrame | None, *, keep_version: bool = False) -> DataFrame:
    """The curated table: one clean row per store and business date.

    With ``keep_version`` the winning report's ``sent_at`` and ``report_id``
    are kept, so later batches can be merged in by comparing versions.
    Without ``stores`` the store attributes are NULL; jobs that never read
    them skip the dimension join (it cannot change the rows, as the
    dimension has one row per store).
    """
    latest = latest_report_per_day(valid_reports(reports))
    if stores is None:
        enriched = latest.select("*", F.lit(None).cast("string").alias("StoreType"),
                                 F.lit(None).cast("string").alias("Assortment"),
                                 F.lit(None).cast("double").alias("CompetitionDistance"))
    else:
        enriched = enrich(latest, stores)
    return enriched.select(curated_columns(latest, keep_version=keep_version))
