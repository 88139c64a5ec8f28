"""The table of replenishment terms in force, one row per store, kept current from the change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from demandflow.operators.feeds import END_OF_HISTORY, current_terms
from demandflow.sources.keyed_table import key_bucket, read_table, upsert

VERSION = ["effective_at", "recorded_at", "terms_id"]


def merge_terms(spark: SparkSession, changes: DataFrame, path: str, as_of: dt.datetime = END_OF_HISTORY) -> DataFrame:
    """Merge a batch of changes into the table at ``path`` and return all terms in force.

    A store's row gives way only to a version that took effect later (ties: entered later, then the
    larger id), so batches may come in any order and more than once.
    """
    latest = current_terms(changes, as_of, keep=["recorded_at"])
    upsert(spark, latest.withColumn("bucket", key_bucket(["store"])), path, ["store"], VERSION, "bucket")
    stored = read_table(spark, path)
    return (latest if stored is None else stored).drop("recorded_at", "bucket")
