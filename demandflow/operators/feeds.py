"""Change feeds resolved to current state: replenishment terms and stock counts.

Both are "latest version per key" problems solved with one aggregate of
``max(struct(order..., payload...))`` per store, which Spark combines
partially before the shuffle, so repeated counts of one store are reduced
map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Defaults that replace missing values of the chosen terms version.
TERM_DEFAULTS = {
    "lead_time_days": 7.0,
    "lead_time_std": 0.0,
    "service_level": 0.95,
    "ordering_cost": 50.0,
    "holding_cost": 1.0,
}

END_OF_HISTORY = dt.datetime(2024, 6, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def terms_valid(df: DataFrame):
    """Terms a policy can use: positive lead time and holding cost, service level in [0.5, 1)."""
    return (
        (F.col("lead_time_days") > 0)
        & (F.col("lead_time_std") >= 0)
        & (F.col("service_level") >= 0.5)
        & (F.col("service_level") < 1)
        & (F.col("ordering_cost") >= 0)
        & (F.col("holding_cost") > 0)
    )


def current_terms(terms: DataFrame, as_of: dt.datetime = END_OF_HISTORY, keep: Sequence[str] = ()) -> DataFrame:
    """Per store, the terms version in force at ``as_of``.

    The version with the greatest ``effective_at <= as_of`` wins; ties go to
    the later ``recorded_at``, then the larger id. Missing values of that
    version take the defaults; older versions never fill gaps. ``keep`` names
    further columns of the version, of those that order it.
    """
    payload = ["terms_id", *TERM_DEFAULTS]
    chosen = (
        terms.filter(F.col("effective_at") <= F.lit(as_of))
        .groupBy("Store")
        .agg(F.max(F.struct("effective_at", "recorded_at", *payload)).alias("v"))
    )
    out = chosen.select(
        F.col("Store").alias("store"),
        F.col("v.terms_id").alias("terms_id"),
        *[F.coalesce(F.col(f"v.{c}"), F.lit(d)).alias(c) for c, d in TERM_DEFAULTS.items()],
        F.col("v.effective_at").alias("effective_at"),
        *[F.col(f"v.{c}").alias(c) for c in keep],
    )
    return out.withColumn("valid", terms_valid(out))


def latest_positions(positions: DataFrame) -> DataFrame:
    """Per store, the count with the latest ``counted_at`` (ties: larger id), kept even when invalid.

    ``valid`` marks a non-null, non-negative ``on_hand``. Repeated rows share a
    position id and every value, so they cannot change the result.
    """
    chosen = positions.groupBy("Store").agg(F.max(F.struct("counted_at", "position_id", "on_hand")).alias("v"))
    return chosen.select(
        F.col("Store").alias("store"),
        F.col("v.position_id").alias("position_id"),
        F.col("v.counted_at").alias("counted_at"),
        F.col("v.on_hand").alias("on_hand"),
        (F.col("v.on_hand").isNotNull() & (F.col("v.on_hand") >= 0)).alias("valid"),
    )
