"""Exact global row numbers without funnelling the data through one task.

``row_number()`` over a window with no partition runs in a single task. Here the
rows are range-partitioned on the order key and sorted within each partition;
the position inside a partition comes from ``monotonically_increasing_id`` and
the offset of each partition from the counts of the partitions before it (one
small row per partition). The order key must be a total order (make it unique,
for example by ending it with the table key) so the numbering is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ID_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    numbered = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.col("_pid").cast("long") * F.lit(1 << _ID_BITS))
                # Range bounds are sampled anew each time the plan runs. Counts and positions must
                # come from the same run, so it is written to the shared folder once.
                .checkpoint())
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .select(*cols, (F.col("_off") + F.col("_pos") + F.lit(1)).alias(name)))
