"""The curated table laid out for per-store work: bucketed by store, sorted by store and date.

All days of a store lie in one bucket, in order. Gap filling, trailing features and fits
per store therefore start right at the scan, without moving a row. The session's
catalog holds the layout, so the table is read by its name.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from demandflow.session import work_dir

KEY = "store"


def write_series_table(curated: DataFrame, table: str, buckets: int | None = None, location: str | None = None) -> None:
    """Write curated rows as the catalog table ``table``, one file for each bucket.

    ``buckets`` should leave some 100 to 200 MB in each; by default there are as many as shuffle
    partitions. The table appears in the catalog once all files are written, so a job that stops
    earlier leaves nothing behind that a reader could see.
    """
    spark = curated.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The same hash deals out rows here and in buckets, so that each task writes one whole bucket.
    (curated.repartition(n, KEY).write.format("parquet").bucketBy(n, KEY).sortBy(KEY, "ds")
     .option("path", location or work_dir(spark, table)).saveAsTable(table))


def fingerprint(df: DataFrame) -> str:
    """Short digest of the paths, sizes and times of all files behind a DataFrame; it changes when the feed does."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        marks.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(marks).encode()).hexdigest()[:16]


def has_table(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)
