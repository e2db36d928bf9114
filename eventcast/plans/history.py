"""The history of all markets as a table that each execution continues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.operators.history import FIELDS, SIGHTING, market_versions, sightings
from eventcast.plans.sqlparts import LANDED_OBJECTS_CTE
from eventcast.session import lasting_dir
from eventcast.sources import market_pages as mp
from eventcast.sources.tables import Tables, not_taken, read_if_any, write_batch

EXECUTIONS = "batch long, pages long"


def market_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every version of each market that the syncs have seen, with the time it held.

    The first execution starts from the stored markets. Later ones take only pages that landed since
    and work out anew only the markets on them, from all their sightings, so pages may come late.
    Unparseable pages and rejected objects go to ``store/quarantine``. ``store`` is by default a folder
    named after ``tables_dir`` in the shared one; its last entry of each execution is the row in
    ``executions``, without which the next one repeats it as a whole.
    """
    t = Tables(spark, tables_dir)
    store = store or lasting_dir(spark, "market_history", tables_dir)
    last = read_if_any(spark, f"{store}/executions", EXECUTIONS).agg(F.max("batch")).first()[0]
    number = 0 if last is None else last + 1
    pages = not_taken(t.market_pages, "page_id", f"{store}/fetched", number)
    n_pages = pages.count()
    if n_pages or last is None:
        objects = mp.parse_market_pages(pages)
        write_batch(mp.page_quarantine(pages), store, "quarantine/pages", number)
        write_batch(mp.rejected_markets(objects), store, "quarantine/objects", number)
        write_batch(pages.select("page_id"), store, "fetched", number)
        found = sightings(mp.normalize_markets(objects))
        if last is None:
            found = found.unionByName(t.markets.select("ticker", *FIELDS), allowMissingColumns=True)
        write_batch(found, store, "sightings", number)
        seen = spark.read.parquet(f"{store}/sightings").where(F.col("batch") <= number)
        touched = seen.where(F.col("batch") == number).select("ticker").distinct()
        versions = market_versions(sightings(seen.join(touched, "ticker", "left_semi")))
        if last is not None:
            kept = spark.read.parquet(f"{store}/versions/batch={last}").join(touched, "ticker", "left_anti")
            versions = versions.unionByName(kept)
        write_batch(versions, store, "versions", number)
        spark.createDataFrame([(number, n_pages)], EXECUTIONS).coalesce(1).write.mode("append").parquet(f"{store}/executions")
        last = number
    return spark.read.parquet(f"{store}/versions/batch={last}")


_STATE = ", ".join(["ticker", *FIELDS])
_DIFFERS = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in sorted(FIELDS))

MARKET_HISTORY_SQL = "WITH " + LANDED_OBJECTS_CTE + f""",
states AS (
  SELECT NULL AS fetched_at, {_STATE} FROM markets
  UNION ALL
  SELECT fetched_at, {_STATE} FROM accepted
  QUALIFY row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY updated_time DESC NULLS LAST,
                             {", ".join(f"{c} DESC" for c in SIGHTING[1:])}) = 1
),
compared AS (
  SELECT *, lag(struct_pack({", ".join(f"{c} := {c}" for c in FIELDS)})) OVER
              (PARTITION BY ticker ORDER BY fetched_at NULLS FIRST) AS before,
         row_number() OVER (PARTITION BY ticker ORDER BY fetched_at NULLS FIRST) AS n
  FROM states
),
opened AS (
  SELECT *, CASE WHEN n = 1 THEN [] ELSE list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) END AS changed
  FROM compared
)
SELECT ticker, row_number() OVER w AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       changed, {", ".join(FIELDS)}
FROM opened WHERE n = 1 OR len(changed) > 0
WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at NULLS FIRST)"""
