"""Stock status of every count, judged by what was known when it was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions import policy as P
from demandflow.functions.dates import utc_date
from demandflow.operators.feeds import TERM_DEFAULTS, terms_valid
from demandflow.operators.policies import size_by_terms

WINDOW_DAYS = 90


def demand_before(sales: DataFrame, moments: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Mean and standard deviation of sales on the selling days among the ``days`` before each date.

    ``moments`` has distinct rows (store, as_of_day); those without a selling day have no row here.
    Days are joined in buckets as long as the window, of which a window touches two at most. So
    each date meets only rows near it, and no store is gathered in one task.
    """
    number = lambda day: F.datediff(day, F.lit("1970-01-01").cast("date"))
    bucket = lambda n: F.floor(n / F.lit(days)).cast("int")
    sold = sales.filter(F.col("sales") > 0).select("store", "ds", "sales", bucket(number(F.col("ds"))).alias("bucket"))
    day = number(F.col("as_of_day"))
    spans = moments.select("store", "as_of_day", F.explode(F.array_distinct(F.array(bucket(day - days), bucket(day - 1)))).alias("bucket"))
    within = F.col("ds").between(F.date_sub("as_of_day", days), F.date_sub("as_of_day", 1))
    return sold.join(spans, ["store", "bucket"]).filter(within).groupBy("store", "as_of_day").agg(
        F.avg("sales").alias("avg_daily_demand"), F.coalesce(F.stddev_samp("sales"), F.lit(0.0)).alias("demand_std")
    )


def terms_at(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each count (store, counted_at, ...) the supply terms in force at its moment, as ``terms``; null if none were.

    Both feeds are put in one order of time per store, and every count takes the last version
    before it, or at the same moment. Of versions that took effect together the one entered last counts, then the larger id.
    """
    version = F.struct("terms_id", *TERM_DEFAULTS)
    changes = terms.select(
        F.col("Store").alias("store"), F.col("effective_at").alias("at"), F.lit(0).alias("kind"),
        F.col("recorded_at").alias("entered"), "terms_id", version.alias("version"),
    )
    counted = counts.select(
        "store", F.col("counted_at").alias("at"), F.lit(1).alias("kind"), F.struct(*counts.columns).alias("count")
    )
    by_time = Window.partitionBy("store").orderBy("at", "kind", "entered", "terms_id").rowsBetween(Window.unboundedPreceding, 0)
    both = changes.unionByName(counted, allowMissingColumns=True)
    return both.withColumn("terms", F.last("version", ignorenulls=True).over(by_time)).filter("kind = 1").select("count.*", "terms")


def status_history(counts: DataFrame, sales: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The status of every usable count, and the counts left out with the reason.

    A count is judged by the demand of the 90 days before its date and the terms in force at its moment, so
    nothing that happens later changes its row. ``changed`` marks a status other than
    that of the store's count before. Repeated rows of a count are one count.
    Left out are null and negative counts, counts without a selling day before them, and those under invalid terms.
    """
    once = counts.select(F.col("Store").alias("store"), "position_id", "counted_at", "on_hand").dropDuplicates(["position_id"])
    dated = once.withColumn("as_of_day", utc_date(F.col("counted_at")))
    demand = demand_before(sales, dated.select("store", "as_of_day").distinct())
    known = terms_at(terms, dated).join(demand, ["store", "as_of_day"], "left")
    known = known.select("*", *[F.coalesce(F.col("terms")[c], F.lit(d)).alias(c) for c, d in TERM_DEFAULTS.items()])
    reason = (
        F.when(F.col("on_hand").isNull(), "null_count")
        .when(F.col("on_hand") < 0, "negative_count")
        .when(F.col("avg_daily_demand").isNull(), "no_recent_sales")
        .when(~terms_valid(known), "invalid_terms")
    )
    known = known.withColumn("reason", reason)
    judged = size_by_terms(known.filter("reason is null")).withColumn(
        "status", P.stock_status(F.col("on_hand"), F.col("reorder_point"), F.col("overstock_threshold")))
    before = F.lag("status").over(Window.partitionBy("store").orderBy("counted_at", "position_id"))
    history = judged.withColumn("previous_status", before).select(
        "position_id", "store", "counted_at", "on_hand", "reorder_point", "overstock_threshold", "status", "previous_status",
        F.coalesce(F.col("previous_status") != F.col("status"), F.lit(False)).alias("changed"),
    )
    left_out = known.filter("reason is not null").select("position_id", "store", "counted_at", "on_hand", "reason")
    return history, left_out


def low_stock_episodes(history: DataFrame) -> DataFrame:
    """Every spell in which a store's counts were low or zero, from the rows of ``status_history``.

    A spell is a longest run of counts with the status ``stockout`` or ``at_risk``. It ends at the store's next count
    that is neither, and is open (``ended_at`` null) if there is none yet.
    """
    in_order = Window.partitionBy("store").orderBy("counted_at", "position_id")
    low = F.col("status").isin("stockout", "at_risk")
    rows = history.select("store", "position_id", "counted_at", "on_hand", "status", F.lead("counted_at").over(in_order).alias("next_at"),
                          F.count_if(~low).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("spell"))
    moment = F.struct("counted_at", "position_id")
    return rows.filter(low).groupBy("store", "spell").agg(
        F.min_by("position_id", moment).alias("first_position_id"), F.min("counted_at").alias("started_at"),
        F.max_by("next_at", moment).alias("ended_at"), F.count(F.lit(1)).alias("n_counts"),
        F.count_if(F.col("status") == "stockout").alias("n_stockouts"), F.min("on_hand").alias("lowest_on_hand"),
    ).select("first_position_id", "store", "started_at", "ended_at", "n_counts", "n_stockouts", "lowest_on_hand")
