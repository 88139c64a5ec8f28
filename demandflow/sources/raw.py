"""Read the raw feeds with their declared schemas.

Parquet binds the declared schema by column name. CSV is read as text with a
header and cast by name, because an explicit CSV schema binds by position.
A missing input is an error that names the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from demandflow.errors import MissingInputError, SchemaError
from demandflow.session import table_path
from demandflow.sources.schemas import RAW_SCHEMAS


def _missing(err: AnalysisException) -> bool:
    cls = getattr(err, "getCondition", lambda: None)() or ""
    return "PATH_NOT_FOUND" in cls or "Path does not exist" in str(err)


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan a Parquet table with a declared schema, failing clearly when absent."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolve the scan so a missing path fails here
        return df
    except AnalysisException as err:
        if _missing(err):
            raise MissingInputError(f"input table not found: {path}") from err
        raise


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV file (plain or .gz) with a header and cast its columns by name."""
    try:
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        present = set(raw.columns)
    except AnalysisException as err:
        if _missing(err):
            raise MissingInputError(f"input file not found: {path}") from err
        raise
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{path} lacks columns {missing}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the six raw feeds from a data folder of Parquet tables."""
    return read_parquet(spark, table_path(data_dir, name), RAW_SCHEMAS[name])
