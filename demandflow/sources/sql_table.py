"""Publish a DataFrame to a SQL table and read it back.

Modes follow the usual names: ``fail`` (error if the table exists),
``replace`` (default) and ``append``. With a JDBC URL the table lives in that
database and reads are split into parallel range queries when a numeric
column and bounds are given; without one, it is a table of the session's
catalog stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandflow.errors import InvalidArgumentError

MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def publish_table(df: DataFrame, table: str, mode: str = "replace", *, url: str | None = None,
                  properties: dict | None = None, location: str | None = None) -> int:
    """Write ``df`` to ``table`` in the given mode and return the number of rows written."""
    if mode not in MODES:
        raise InvalidArgumentError(f"mode must be one of {sorted(MODES)}, got {mode!r}")
    spark = df.sparkSession
    rows = df.cache()
    try:
        n = rows.count()
        if url:
            rows.write.jdbc(url, table, mode=MODES[mode], properties=properties or {})
        else:
            writer = rows.write.mode(MODES[mode]).format("parquet")
            if location:
                writer = writer.option("path", location)
            writer.saveAsTable(table)
    finally:
        rows.unpersist()
    if not url:
        spark.catalog.refreshTable(table)
    return n


def read_table(spark: SparkSession, table: str, *, url: str | None = None, properties: dict | None = None,
               column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read a whole table; JDBC reads split on ``column`` when bounds are given."""
    if not url:
        return spark.table(table)
    if column and lower is not None and upper is not None and partitions:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
