"""Small reports kept as CSV files, reused when the same configuration asks again."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from demandflow.session import lasting_dir


def report_path(base: str, name: str, config: dict) -> str:
    """Folder of a report, keyed by its configuration (sorted ``key=value`` parts)."""
    parts = "/".join(f"{k}={config[k]}" for k in sorted(config))
    return f"{base.rstrip('/')}/{name}/{parts}"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        schema_json = spark.read.text(f"{path}/_schema").first()
        if schema_json is None:
            return None
        schema = T.StructType.fromJson(json.loads(schema_json[0]))
        return spark.read.option("header", True).schema(schema).csv(f"{path}/rows")
    except AnalysisException:
        return None


def cached_csv_report(spark: SparkSession, name: str, config: dict, compute: Callable[[], DataFrame],
                      output_dir: str | None = None) -> DataFrame:
    """Read the report for ``config`` when present; otherwise compute it, write it as CSV and read it back.

    The column types are stored next to the rows, so a reused report has the
    same schema as a fresh one.
    """
    base = output_dir or lasting_dir(spark, "reports")
    path = report_path(base, name, config)
    existing = _read(spark, path)
    if existing is not None:
        return existing
    df = compute()
    df.write.mode("overwrite").option("header", True).csv(f"{path}/rows")
    spark.createDataFrame([(df.schema.json(),)], "s string").write.mode("overwrite").text(f"{path}/_schema")
    return _read(spark, path)
