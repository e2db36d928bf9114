"""Typed scans and snapshot writes of the stored and landed tables.

Every table is a Parquet dataset ``<root>/<name>.parquet`` read with its fixed
schema, so column pruning and filter pushdown reach the scan. A table that does
not exist yet reads as empty, which is how a first sync starts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventcast.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def is_missing(error: AnalysisException) -> bool:
    """Does the error say that a path does not exist, rather than that its data is wrong?"""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    schema = TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as exc:
        if is_missing(exc):
            return spark.createDataFrame([], schema)
        raise


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).markets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new immutable Parquet snapshot at ``path`` and return it.

    Snapshots are never overwritten in place: a job writes the next version of a
    table to a new path and readers switch to it once it is complete.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet dataset at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_any(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The dataset at ``path``, or no rows of ``schema`` while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if is_missing(exc):
            return spark.createDataFrame([], schema)
        raise


def newest_version(spark: SparkSession, path: str, version: str, otherwise: DataFrame) -> DataFrame:
    """The rows of the last folder ``version=<number>`` under ``path``; ``otherwise`` while there is none."""
    versions = read_if_any(spark, path, f"{version} long")
    last = versions.agg(F.max(version)).first()[0]
    return otherwise if last is None else versions.where(F.col(version) == last).select(*otherwise.columns)


def write_batch(df: DataFrame, out_dir: str, table: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write what a batch adds to ``table`` to a folder of its own, which repeating the batch replaces."""
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{out_dir}/{table}/batch={batch_id}")


def not_taken(landed: DataFrame, key: str, table: str, before: int) -> DataFrame:
    """Landed rows whose ``key`` is not in the batches of ``table`` with a number under ``before``."""
    seen = read_if_any(landed.sparkSession, table, f"{key} long, batch long").where(F.col("batch") < before)
    return landed.join(seen.select(key), key, "left_anti").select(*landed.columns)
