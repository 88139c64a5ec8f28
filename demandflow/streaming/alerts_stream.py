"""Keep stock alerts current as stock counts arrive.

Policies are fixed for the life of the stream and stored as a table when it
starts. Each batch of counts is merged into a latest-count table keyed by
store (newest ``counted_at``, then larger id, so a late-arriving older count
never replaces a newer one), and the alert rows of the stores it touched are
recomputed and upserted by store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandflow.operators import policies as P
from demandflow.sources.keyed_table import key_bucket, read_table, table_name, upsert
from demandflow.sources.schemas import STOCK_POSITIONS

VERSION = ["counted_at", "position_id"]
ALERT_TABLE_COLUMNS = ["store", *P.ALERT_COLUMNS]


def _alert_rows(policies: DataFrame, positions: DataFrame) -> DataFrame:
    pos = positions.select("store", "on_hand", *VERSION)
    return P.classify(policies, pos, carry=VERSION).select("store", *P.ALERT_COLUMNS, *VERSION).withColumn("bucket", key_bucket(["store"]))


def init_alert_table(spark: SparkSession, policies: DataFrame, policies_path: str, alerts_path: str) -> None:
    """Store the policies and start the alert table with every store and no count yet.

    A restart keeps the policies that the stream began with.
    """
    if not spark.catalog.tableExists(table_name(policies_path)):
        policies.write.format("parquet").option("path", policies_path).mode("overwrite").saveAsTable(table_name(policies_path))
    if read_table(spark, alerts_path) is None:
        stored = spark.table(table_name(policies_path))
        empty = spark.createDataFrame([], "store long, on_hand double, counted_at timestamp, position_id long")
        upsert(spark, _alert_rows(stored, empty), alerts_path, ["store"], VERSION, "bucket")


def apply_counts(spark: SparkSession, counts: DataFrame, policies_path: str, positions_path: str, alerts_path: str) -> None:
    """Merge one batch of counts and refresh the alerts of the stores it names."""
    latest = counts.groupBy("Store").agg(F.max(F.struct(*VERSION, "on_hand")).alias("v")).select(
        F.col("Store").alias("store"), "v.counted_at", "v.position_id", "v.on_hand"
    ).withColumn("bucket", key_bucket(["store"]))
    upsert(spark, latest, positions_path, ["store"], VERSION, "bucket")
    touched = latest.select("store")
    current = read_table(spark, positions_path)
    if current is None:  # no count has come yet
        return
    current = current.join(touched, "store", "left_semi")
    policies = spark.table(table_name(policies_path)).join(touched, "store", "left_semi")
    upsert(spark, _alert_rows(policies, current), alerts_path, ["store"], VERSION, "bucket")


def start_alert_stream(spark: SparkSession, landing: str, policies: DataFrame, state_dir: str, checkpoint: str,
                       *, available_now: bool = True, max_files_per_trigger: int = 2) -> StreamingQuery:
    """Stream stock counts from ``landing`` and maintain the alert table under ``state_dir``."""
    policies_path, positions_path, alerts_path = (f"{state_dir}/policies", f"{state_dir}/positions", f"{state_dir}/alerts")
    init_alert_table(spark, policies, policies_path, alerts_path)

    def apply(batch: DataFrame, epoch: int) -> None:
        rows = batch.persist()
        try:
            apply_counts(spark, rows, policies_path, positions_path, alerts_path)
        finally:
            rows.unpersist()

    stream = spark.readStream.schema(STOCK_POSITIONS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained alert table, in the columns of the batch alert report."""
    return read_table(spark, f"{state_dir}/alerts").select(*ALERT_TABLE_COLUMNS)
