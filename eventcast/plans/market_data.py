"""Price-history jobs: candle range fetches, trade OHLC bars, coverage and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventcast.operators import candles as cd
from eventcast.operators import trades as tr
from eventcast.plans.sqlparts import DISTINCT_TRADES_CTE
from eventcast.sources.tables import Tables

UTC = dt.timezone.utc
# Default range fetch: hourly bars of every ticker during May 2024.
RANGE_PERIOD = 60
RANGE_START = dt.datetime(2024, 5, 1, tzinfo=UTC)
RANGE_END = dt.datetime(2024, 5, 31, 23, 0, tzinfo=UTC)


def candles_in_range(spark: SparkSession, tables_dir: str, period: int = RANGE_PERIOD,
                     start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END,
                     tickers=None) -> DataFrame:
    """Stored candles of one period within ``[start, end]`` for ``tickers`` (all by default)."""
    return cd.candles_in_range(Tables(spark, tables_dir).candlesticks, period, start, end, tickers)


def candles_in_range_with_prior(spark: SparkSession, tables_dir: str, period: int = RANGE_PERIOD,
                                start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END,
                                tickers=None) -> DataFrame:
    """:func:`candles_in_range` plus each ticker's last candle before ``start``."""
    return cd.candles_in_range_with_prior(Tables(spark, tables_dir).candlesticks, period, start,
                                          end, tickers)


def trade_ohlc_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-minute, hourly and daily OHLC bars from the landed trades."""
    return tr.trade_ohlc_bars(Tables(spark, tables_dir).trades)


def candle_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars inside and outside each synced market's look-back windows."""
    t = Tables(spark, tables_dir)
    return cd.candle_coverage(t.markets, t.candlesticks)


def market_volume_vs_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored market volume against the contracts in its landed trades."""
    t = Tables(spark, tables_dir)
    return tr.market_volume_vs_trades(t.markets, t.trades)


def _ts(v: dt.datetime) -> str:
    return f"TIMESTAMPTZ '{v.isoformat()}'"


CANDLES_IN_RANGE_SQL = f"""
SELECT * FROM candlesticks
WHERE period_interval = {RANGE_PERIOD}
  AND end_period_ts BETWEEN {_ts(RANGE_START)} AND {_ts(RANGE_END)}"""

CANDLES_IN_RANGE_WITH_PRIOR_SQL = f"""
SELECT *, false AS before_start FROM candlesticks
WHERE period_interval = {RANGE_PERIOD}
  AND end_period_ts BETWEEN {_ts(RANGE_START)} AND {_ts(RANGE_END)}
UNION ALL
SELECT * EXCLUDE (rn), true AS before_start FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY end_period_ts DESC) AS rn
  FROM candlesticks
  WHERE period_interval = {RANGE_PERIOD} AND end_period_ts < {_ts(RANGE_START)}
) WHERE rn = 1"""

TRADE_OHLC_BARS_SQL = "WITH " + DISTINCT_TRADES_CTE + """,
periods(period) AS (VALUES (1), (60), (1440)),
b AS (
  SELECT t.*, p.period,
         make_timestamp(CAST(ceil(epoch_us(t.ts) / (p.period * 60000000.0)) AS BIGINT)
                        * p.period * 60000000) AS bar_end
  FROM trades1 t, periods p
)
SELECT ticker, CAST(period AS INTEGER) AS period_interval, bar_end AS end_period_ts,
       first(price ORDER BY ts, trade_id) FILTER (WHERE price IS NOT NULL) AS price_open,
       max(price) AS price_high, min(price) AS price_low,
       last(price ORDER BY ts, trade_id) FILTER (WHERE price IS NOT NULL) AS price_close,
       sum(quantity) AS volume, count(*) AS n_trades
FROM b GROUP BY ticker, period, bar_end"""

CANDLE_COVERAGE_SQL = """
WITH lb(period, secs) AS (VALUES (1, 9000), (60, 432000), (1440, 2592000)),
mp AS (
  SELECT m.ticker, lb.period, m.close_time - to_seconds(lb.secs) AS lo, m.close_time AS hi
  FROM markets m, lb
  WHERE m.candles_synced_at IS NOT NULL AND m.close_time IS NOT NULL
)
SELECT mp.ticker, CAST(mp.period AS INTEGER) AS period_interval,
       count(c.ticker) FILTER (WHERE c.end_period_ts BETWEEN mp.lo AND mp.hi) AS n_bars,
       count(c.ticker) FILTER (WHERE c.end_period_ts BETWEEN mp.lo AND mp.hi
                               AND c.price_close IS NOT NULL) AS n_priced,
       count(c.ticker) FILTER (WHERE NOT (c.end_period_ts BETWEEN mp.lo AND mp.hi)) AS n_outside,
       min(c.end_period_ts) FILTER (WHERE c.end_period_ts BETWEEN mp.lo AND mp.hi) AS first_end,
       max(c.end_period_ts) FILTER (WHERE c.end_period_ts BETWEEN mp.lo AND mp.hi) AS last_end
FROM mp LEFT JOIN candlesticks c ON c.ticker = mp.ticker AND c.period_interval = mp.period
GROUP BY mp.ticker, mp.period"""

MARKET_VOLUME_VS_TRADES_SQL = "WITH " + DISTINCT_TRADES_CTE + """,
agg AS (SELECT ticker, sum(quantity) AS traded, count(*) AS n_trades FROM trades1 GROUP BY ticker)
SELECT m.ticker, m.volume, CAST(coalesce(a.traded, 0) AS BIGINT) AS traded,
       coalesce(a.n_trades, 0) AS n_trades, m.volume - coalesce(a.traded, 0) AS diff
FROM markets m LEFT JOIN agg a USING (ticker)"""
