"""Intermediate tables in the session's shared folder, and joins on keys that may be hot."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.session import table_path, work_dir


_SCRATCH: list[list[str]] = []


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``written`` makes inside, at the end, but for those written with ``keep``."""
    _SCRATCH.append([])
    try:
        yield
    finally:
        for made in _SCRATCH.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor never repeats earlier steps, and
    later passes read a narrow table instead of whole texts.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    if _SCRATCH and not keep:
        _SCRATCH[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def row_count(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]


def held_back(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fixed fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def draw(doc_id: Column) -> Column:
    """A number in [0, 1) that depends on the id alone, for samples that a retried task draws again."""
    return F.pmod(F.xxhash64(F.lit(11), doc_id), F.lit(1 << 30)) / float(1 << 30)


def groups_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from batches sorted by it; a group may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), batch.num_rows] if batch.num_rows else [0]
        for a, b in zip(edges, edges[1:], strict=False):
            if held and held[0].column(key)[0].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
