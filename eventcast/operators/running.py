"""Running totals per key that stay spread over many tasks when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, key: str, at: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` up to and including ``at``.

    ``rows`` has one row per ``key`` and ``at``, a timestamp. Rows are added up within their day, and
    each day starts from the sum of the days before, of which there is one row per key and day.
    """
    dated = rows.withColumn("_day", F.to_date(at))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (dated.groupBy(key, "_day").agg(F.sum(value).alias("_total"))
               .select(key, "_day", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_earlier")))
    today = Window.partitionBy(key, "_day").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dated.withColumn("_today", F.sum(value).over(today)).join(earlier, [key, "_day"])
            .select(*rows.columns, (F.col("_earlier") + F.col("_today")).alias(name)))
