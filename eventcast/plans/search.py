"""Listing searches, key lookups and keyset paging over stored and landed tables.

Every filter is an optional keyword, and one left out does nothing. Key sets for lookups may be DataFrames of any size.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.operators import markets as mk
from eventcast.operators import search as se
from eventcast.operators.trades import distinct_trades
from eventcast.schemas import LANDED_MARKET_COLUMNS, MARKET_COLUMNS
from eventcast.sources import market_pages as mp
from eventcast.sources.tables import Tables
from eventcast.plans.sqlparts import DISTINCT_TRADES_CTE, LANDED_OBJECTS_CTE, NEWEST_LANDED_CTE

UTC = dt.timezone.utc
# The requests whose results the SQL statements below give.
MARKET_REQUEST = {"status": "finalized",
                         "min_close": dt.datetime(2024, 3, 1, tzinfo=UTC),
                         "max_close": dt.datetime(2024, 5, 31, 23, 59, 59, tzinfo=UTC)}
LANDED_REQUEST = {"mve": "exclude", "min_settled": dt.datetime(2024, 5, 31, 17, tzinfo=UTC)}
TRADE_REQUEST = {"ticker": "ZQRATE-24MAY29-T5.25",
                        "min_ts": dt.datetime(2024, 3, 1, tzinfo=UTC),
                        "max_ts": dt.datetime(2024, 4, 30, 23, 59, 59, tzinfo=UTC)}
EVENT_REQUEST = {"status": "settled", "min_close": dt.datetime(2024, 3, 1, tzinfo=UTC)}
SERIES_REQUEST = {"category": "Economics", "tags": ["rates", "inflation", "jobs"]}
PAGE_SIZE = 100
TRADE_PAGE_SIZE = 1000


def search_markets(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Stored markets matching the filters (event, series, tickers, status, time bounds)."""
    t = Tables(spark, tables_dir)
    return se.search_markets(t.markets, t.market_events, **filters)


def landed_market_versions(pages: DataFrame) -> DataFrame:
    """The newest landed version of every ticker, with ``is_mve``."""
    objects = mp.normalize_markets(mp.parse_market_pages(pages))
    order = F.struct(F.col("updated_time").isNotNull(), "updated_time", "fetched_at",
                     "page_no", "position", "page_id")
    payload = F.struct(*[F.col(c) for c in LANDED_MARKET_COLUMNS[1:]], "is_mve")
    return (objects.groupBy("ticker").agg(F.max_by(payload, order).alias("_r"))
            .select("ticker", "_r.*"))


def search_landed_markets(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Newest landed version per ticker matching the exchange's filters, combo filter included."""
    t = Tables(spark, tables_dir)
    rows = landed_market_versions(t.market_pages)
    return se.filter_markets(rows, t.market_events, **filters).select(
        *LANDED_MARKET_COLUMNS, "is_mve")


def _distinct_matching(trades: DataFrame, conditions: list[Column]) -> DataFrame:
    """Distinct trades matching all ``conditions``, judged on the kept copy of each trade.

    Only trade ids with some matching copy are de-duplicated (a pruned scan and a
    semi-join), so a narrow search never shuffles the whole trade table.
    """
    if not conditions:
        return distinct_trades(trades)
    matches = reduce(Column.__and__, conditions)
    candidates = trades.where(matches).select("trade_id").distinct()
    return distinct_trades(trades.join(candidates, "trade_id", "left_semi")).where(matches)


def search_trades(spark: SparkSession, tables_dir: str, ticker: str | None = None,
                  min_ts: dt.datetime | None = None, max_ts: dt.datetime | None = None) -> DataFrame:
    """Distinct trades of a ticker within an inclusive time range."""
    trades = Tables(spark, tables_dir).trades
    conds = []
    if ticker is not None:
        conds.append(F.col("ticker") == ticker)
    if min_ts is not None:
        conds.append(F.col("ts") >= mk.as_column(min_ts))
    if max_ts is not None:
        conds.append(F.col("ts") <= mk.as_column(max_ts))
    return _distinct_matching(trades, conds)


def search_events(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Events by status, series and the close time of any of their markets."""
    t = Tables(spark, tables_dir)
    return se.search_events(t.market_events, t.markets, **filters)


def events_with_markets(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Matching events with their stored markets nested."""
    t = Tables(spark, tables_dir)
    return se.events_with_markets(t.market_events, t.markets, **filters)


def search_series(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Series by category and tags (any tag matching)."""
    return se.search_series(Tables(spark, tables_dir).series, **filters)


def series_with_volume(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Matching series with the total stored volume of their markets."""
    t = Tables(spark, tables_dir)
    return se.series_with_volume(t.series, t.market_events, t.markets,
                                 **filters)


def lookup_markets(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Stored markets for a set of tickers; by default every ticker seen in the trades."""
    t = Tables(spark, tables_dir)
    if keys is None:
        keys = t.trades.select("ticker")
    return se.lookup(t.markets, "ticker", keys).select(*MARKET_COLUMNS)


def lookup_events(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Events for a set of event tickers; by default those of the stored markets."""
    t = Tables(spark, tables_dir)
    if keys is None:
        keys = t.markets.select("event_ticker")
    return se.lookup(se.one_row_per_event(t.market_events), "event_ticker", keys)


def lookup_series(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Series for a set of series tickers; by default those named by the event listing."""
    t = Tables(spark, tables_dir)
    if keys is None:
        keys = t.market_events.select("series_ticker")
    return se.lookup(t.series, "series_ticker", keys)


def page_markets_after(spark: SparkSession, tables_dir: str, cursor: str | None = None,
                       limit: int = PAGE_SIZE) -> DataFrame:
    """The next page of stored markets after a cursor ticker."""
    return se.page_after(Tables(spark, tables_dir).markets, "ticker", cursor, limit).select(
        *MARKET_COLUMNS)


def page_trades_after(spark: SparkSession, tables_dir: str, cursor: int | None = None,
                      limit: int = TRADE_PAGE_SIZE, ticker: str | None = None) -> DataFrame:
    """The next page of distinct trades after a cursor trade id, optionally of one ticker.

    The page's ids are found first, and only their rows are read whole and de-duplicated. For one
    ticker, ids with any copy of it are candidates, as the kept copy may name another.
    """
    trades = Tables(spark, tables_dir).trades
    if cursor is not None:
        trades = trades.where(F.col("trade_id") > F.lit(cursor))
    if ticker is not None:
        return se.page_after(_distinct_matching(trades, [F.col("ticker") == ticker]), "trade_id", None, limit)
    page = se.page_after(trades.select("trade_id").distinct(), "trade_id", None, limit)
    return distinct_trades(trades.join(page, "trade_id", "left_semi")).orderBy("trade_id")


def _ts(v: dt.datetime) -> str:
    return f"TIMESTAMPTZ '{v.isoformat()}'"


SEARCH_MARKETS_SQL = f"""
SELECT * FROM markets
WHERE status = '{MARKET_REQUEST["status"]}'
  AND close_time >= {_ts(MARKET_REQUEST["min_close"])}
  AND close_time <= {_ts(MARKET_REQUEST["max_close"])}"""

SEARCH_LANDED_MARKETS_SQL = "WITH " + LANDED_OBJECTS_CTE + ",\n" + NEWEST_LANDED_CTE + f"""
SELECT ticker, event_ticker, market_type, created_time, updated_time, open_time, close_time,
       latest_expiration_time, status, volume, volume_fp, result, open_interest,
       open_interest_fp, settlement_ts, is_mve
FROM newest
WHERE NOT coalesce(is_mve, false)
  AND settlement_ts >= {_ts(LANDED_REQUEST["min_settled"])}"""

SEARCH_TRADES_SQL = "WITH " + DISTINCT_TRADES_CTE + f"""
SELECT * FROM trades1
WHERE ticker = '{TRADE_REQUEST["ticker"]}'
  AND ts BETWEEN {_ts(TRADE_REQUEST["min_ts"])} AND {_ts(TRADE_REQUEST["max_ts"])}"""

_EVENTS_CTE = f"""
ev AS (SELECT DISTINCT * FROM market_events),
matched AS (
  SELECT * FROM ev
  WHERE status = '{EVENT_REQUEST["status"]}'
    AND event_ticker IN (SELECT event_ticker FROM markets
                         WHERE close_time >= {_ts(EVENT_REQUEST["min_close"])})
)"""

SEARCH_EVENTS_SQL = "WITH " + _EVENTS_CTE + "\nSELECT * FROM matched"

EVENTS_WITH_MARKETS_SQL = "WITH " + _EVENTS_CTE + """,
nested AS (
  SELECT event_ticker,
         list({'ticker': ticker, 'status': status, 'close_time': close_time, 'result': result,
               'volume': volume, 'open_interest': open_interest} ORDER BY ticker) AS markets
  FROM markets GROUP BY event_ticker
)
SELECT e.*, coalesce(n.markets, []) AS markets
FROM matched e LEFT JOIN nested n USING (event_ticker)"""

_SERIES_WHERE = (f"category = '{SERIES_REQUEST['category']}' AND "
                 "coalesce(list_has_any(tags, ["
                 + ", ".join(f"'{t}'" for t in SERIES_REQUEST["tags"]) + "]), false)")

SEARCH_SERIES_SQL = f"SELECT * FROM series WHERE {_SERIES_WHERE}"

SERIES_WITH_VOLUME_SQL = f"""
WITH links AS (SELECT DISTINCT event_ticker, series_ticker FROM market_events),
agg AS (SELECT l.series_ticker, sum(m.volume) AS total_volume, count(*) AS n_markets
        FROM markets m JOIN links l USING (event_ticker) GROUP BY l.series_ticker)
SELECT s.series_ticker, s.title, s.category, CAST(coalesce(a.total_volume, 0) AS BIGINT) AS total_volume,
       coalesce(a.n_markets, 0) AS n_markets
FROM series s LEFT JOIN agg a USING (series_ticker)
WHERE {_SERIES_WHERE.replace('category', 's.category').replace('tags', 's.tags')}"""

LOOKUP_MARKETS_SQL = "SELECT * FROM markets WHERE ticker IN (SELECT ticker FROM trades)"

LOOKUP_EVENTS_SQL = """
SELECT DISTINCT * FROM market_events WHERE event_ticker IN (SELECT event_ticker FROM markets)"""

LOOKUP_SERIES_SQL = """
SELECT * FROM series WHERE series_ticker IN (SELECT series_ticker FROM market_events)"""

PAGE_MARKETS_AFTER_SQL = f"SELECT * FROM markets ORDER BY ticker LIMIT {PAGE_SIZE}"

PAGE_TRADES_AFTER_SQL = "WITH " + DISTINCT_TRADES_CTE + f"""
SELECT * FROM trades1 ORDER BY trade_id LIMIT {TRADE_PAGE_SIZE}"""
