"""How published daily totals changed as reports landed, found from signed changes per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions.dates import utc_date


def figure_changes(valid: DataFrame) -> DataFrame:
    """Every landing day on which a store's figure for a business date was new or changed.

    Returns landed_on, ds, store, is_new and change (the new figure less the one before). A store's figure at the end of a day is that of
    the report sent last so far, so only the last report of each landing day counts, in whatever order they came.
    """
    last = F.max(F.struct("sent_at", "report_id", "Sales")).alias("last")
    daily = valid.withColumn("landed_on", utc_date(F.col("sent_at"))).groupBy("Store", "ds", "landed_on").agg(last)
    before = F.lag("last.Sales").over(Window.partitionBy("Store", "ds").orderBy("landed_on"))
    sales = F.col("last.Sales")
    return daily.withColumn("before", before).filter(F.col("before").isNull() | (F.col("before") != sales)).select(
        "landed_on", "ds", F.col("Store").alias("store"), F.col("before").isNull().alias("is_new"),
        (sales - F.coalesce("before", F.lit(0))).alias("change"),
    )


def total_revisions(valid: DataFrame) -> DataFrame:
    """Network totals per business date before and after each landing day that changed them.

    Adding up signed changes gives every total without keeping all stores' figures at hand. ``total_before`` is null while no
    store has a figure for the date. Changes that cancel out are still a row, as figures did change.
    """
    per_day = figure_changes(valid).groupBy("landed_on", "ds").agg(
        F.count(F.lit(1)).alias("n_stores"), F.sum("change").alias("change"), F.count_if("is_new").alias("new"))
    so_far = Window.partitionBy("ds").orderBy("landed_on").rowsBetween(Window.unboundedPreceding, 0)
    after, reporting = F.sum("change").over(so_far), F.sum("new").over(so_far)
    return per_day.withColumns({"total_after": after, "reporting": reporting}).select(
        "landed_on", "ds", "n_stores",
        F.when(F.col("reporting") > F.col("new"), F.col("total_after") - F.col("change")).alias("total_before"), "total_after",
    )
