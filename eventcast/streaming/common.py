"""Stream sources over landing folders and the keyed update log used by the sinks."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventcast.schemas import TABLES
from eventcast.sources.tables import read_if_any, read_table, table_path


def landed_stream(spark: SparkSession, tables_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``tables_dir`` with its schema.

    A landing folder ``<name>.parquet/`` is streamed as a whole; a table kept as a
    single file is streamed from its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def half_of_landed(spark: SparkSession, tables_dir: str, name: str) -> int:
    """How many files of table ``name`` make up half of those landed so far, one at least.

    Each micro-batch looks into what earlier ones stored. As many micro-batches as files would make
    that work grow with the square of what has landed.
    """
    return max(1, math.ceil(len(read_table(spark, tables_dir, name).inputFiles()) / 2))


def write_update_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write one micro-batch of changed keyed rows; a replay replaces the same folder."""
    batch.write.mode("overwrite").parquet(f"{table_dir}/updates/batch={batch_id}")


FOLDS = "batch long, snapshot string"


def _last_fold(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """The last micro-batch that was folded, and the snapshot that holds all up to it."""
    last = read_if_any(spark, f"{table_dir}/folds", FOLDS).orderBy(F.desc("batch")).select("batch", "snapshot").first()
    return tuple(last) if last else (-1, None)


def read_update_log(spark: SparkSession, table_dir: str, key: Sequence[str],
                    schema) -> DataFrame:
    """The keyed table: per key the row from the newest micro-batch that wrote it.

    Reads the last snapshot of :func:`fold_updates` and only the updates since.
    """
    cols = [f.name for f in schema.fields]
    folded, snapshot = _last_fold(spark, table_dir)
    updates = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    log = read_if_any(spark, f"{table_dir}/updates", updates).where(F.col("batch") > folded)
    batches = log.select("batch").distinct().count()
    if batches + bool(snapshot) == 1:
        # One snapshot or micro-batch alone has a single row per key already.
        return (spark.read.schema(schema).parquet(snapshot) if snapshot else log).select(*cols)
    log = log.select(*cols, F.col("batch").cast("long").alias("batch"))
    if snapshot:
        log = log.unionByName(spark.read.schema(schema).parquet(snapshot).select(*cols, F.lit(folded).cast("long").alias("batch")))
    return (log.repartition(*key).groupBy(*key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c not in key]), F.col("batch")).alias("_r"))
            .select(*key, "_r.*").select(*cols))


def fold_updates(spark: SparkSession, table_dir: str, key: Sequence[str], schema) -> None:
    """Fold all updates so far into one snapshot with a single row per key.

    The snapshot counts only once a row that names it is written last. After a crash before that,
    reads go on with the old snapshot and the same updates. Later micro-batches need not wait.
    """
    last = read_if_any(spark, f"{table_dir}/updates", "batch long").agg(F.max("batch")).first()[0]
    if last is None or last <= _last_fold(spark, table_dir)[0]:
        return
    snapshot = f"{table_dir}/snapshots/{uuid.uuid4().hex}"
    read_update_log(spark, table_dir, key, schema).write.parquet(snapshot)
    spark.createDataFrame([(last, snapshot)], FOLDS).coalesce(1).write.mode("append").parquet(f"{table_dir}/folds")


def run_available(writer) -> None:
    """Process everything landed so far, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
