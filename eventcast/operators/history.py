"""Every version of a market: what its listing said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcast.schemas import LANDED_MARKET_COLUMNS

SIGHTING = ["updated_time", "page_no", "page_id", "position"]  # which object of one fetch counts: the greatest
FIELDS = LANDED_MARKET_COLUMNS[1:]


def sightings(objects: DataFrame) -> DataFrame:
    """One row per ticker and ``fetched_at``, of the newest object then seen.

    It keeps the columns that decide this, so sightings of several loads can be put together and
    reduced again.
    """
    order = F.struct(F.col("updated_time").isNotNull(), *SIGHTING)
    row = F.struct(*FIELDS, *SIGHTING[1:])
    return objects.groupBy("ticker", "fetched_at").agg(F.max_by(row, order).alias("_row")).select("ticker", "fetched_at", "_row.*")


def market_versions(seen: DataFrame) -> DataFrame:
    """Versions of each market from its :func:`sightings`; one without a time comes first.

    A sighting opens a version unless all fields equal those of the one before. ``changed`` names
    the fields that differ from the version before. A market has at most one sighting per fetch, so
    these windows grow with the number of syncs, not with the number of markets.
    """
    in_time = Window.partitionBy("ticker").orderBy("fetched_at")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(FIELDS)]
    opened = (seen.withColumn("_before", F.lag(F.struct(*FIELDS)).over(in_time))
              .withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>"))
                          .otherwise(F.array_compact(F.array(*differs))))
              .where(F.col("_before").isNull() | (F.size("changed") > 0)))
    return opened.select("ticker", F.row_number().over(in_time).alias("version"), F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(in_time).alias("valid_to"), "changed", *FIELDS)
