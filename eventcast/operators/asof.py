"""Backward as-of join: for each probe, the latest fact of the same key at or before it.

Spark has no ``ASOF JOIN``, so the match is built from a union, windows and an
aggregate, in two levels that keep every task bounded even when one key holds
a large share of all facts:

1. **Within a time bucket.** Probes and facts are unioned and partitioned by
   ``(key, bucket)``, where the bucket is a fixed slice of time (one day by
   default). A running ``last(..., ignorenulls)`` over time order, facts before
   probes on equal times, gives each probe the latest qualifying fact of its own
   bucket. A hot key is spread over as many tasks as it has buckets.
2. **Carry-in from earlier buckets.** Facts are pre-aggregated per
   ``(key, bucket)`` (map-side partial aggregation) to the latest qualifying
   value of each bucket. Those summaries, together with one marker row per
   probed bucket, are scanned per key in bucket order; the running value at a
   marker is the latest fact of any strictly earlier bucket. This stage holds at
   most one row per key and bucket, so it grows with the time span, not with
   the number of facts.

The in-bucket match wins when present, otherwise the carry-in is used. No pairs
of probes and facts are ever formed.

Each output column ("carry") is defined by a value over fact rows and an
optional filter; its result is the value of the latest fact (by fact time, then
the ``fact_order`` columns) among the facts that pass the filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_SECONDS = 86400


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    us = F.unix_micros(ts)
    step = F.lit(bucket_seconds * 1_000_000)
    return ((us - F.pmod(us, step)) / step).cast("long")


def asof_latest(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    probe_time: Column,
    fact_time: Column,
    carries: Mapping[str, tuple[Column, Column | None]],
    fact_order: Sequence[Column] = (),
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Attach to every probe row the carried values of its latest matching fact.

    ``probes`` keeps all its columns; one column per entry of ``carries`` is
    added, NULL when no fact of the key qualifies at or before ``probe_time``.
    The bound is inclusive. Probes with a NULL time match nothing and are dropped.
    """
    names = list(carries)
    probe_struct = F.struct(*[F.col(c) for c in probes.columns])
    n_order = len(fact_order)
    order_names = [f"_o{i}" for i in range(n_order)]

    probe_rows = probes.select(
        F.col(key).alias("_k"),
        probe_time.alias("_t"),
        F.lit(1).alias("_side"),
        *[F.lit(None).alias(o) for o in order_names],
        *[F.lit(None).alias(n) for n in names],
        probe_struct.alias("_probe"),
    ).where(F.col("_t").isNotNull())
    fact_rows = facts.select(
        F.col(key).alias("_k"),
        fact_time.alias("_t"),
        F.lit(0).alias("_side"),
        *[c.alias(o) for c, o in zip(fact_order, order_names)],
        *[(v if cond is None else F.when(cond, v)).alias(n) for n, (v, cond) in carries.items()],
        F.lit(None).cast(probe_struct_type(probes)).alias("_probe"),
    ).where(F.col("_t").isNotNull())

    both = probe_rows.unionByName(fact_rows).withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
    w1 = (Window.partitionBy("_k", "_b")
          .orderBy("_t", "_side", *order_names)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_bucket = both.select(
        "_k", "_b", "_side", "_probe",
        *[F.last(n, ignorenulls=True).over(w1).alias(n) for n in names],
    ).where(F.col("_side") == 1).drop("_side")

    # Latest qualifying value per key and bucket, aggregated map-side.
    rank = F.struct(F.col("_t"), *[F.col(o) for o in order_names])
    summaries = (fact_rows.withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
                 .groupBy("_k", "_b")
                 .agg(*[F.max_by(F.col(n), F.when(F.col(n).isNotNull(), rank)).alias(n)
                        for n in names])
                 .withColumn("_side", F.lit(1)))
    markers = (probe_rows.select("_k", _bucket(F.col("_t"), bucket_seconds).alias("_b"))
               .distinct()
               .select("_k", "_b", F.lit(0).alias("_side"),
                       *[F.lit(None).cast(summaries.schema[n].dataType).alias(n) for n in names]))
    w2 = (Window.partitionBy("_k").orderBy("_b", "_side")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry_in = (markers.unionByName(summaries)
                .select("_k", "_b", "_side",
                        *[F.last(n, ignorenulls=True).over(w2).alias(f"{n}__prior") for n in names])
                .where(F.col("_side") == 0).drop("_side"))

    joined = in_bucket.join(carry_in, ["_k", "_b"], "left")
    return joined.select(
        "_probe.*",
        *[F.coalesce(F.col(n), F.col(f"{n}__prior")).alias(n) for n in names],
    )


def probe_struct_type(df: DataFrame) -> T.StructType:
    """The (nullable) struct type holding one row of ``df``."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
