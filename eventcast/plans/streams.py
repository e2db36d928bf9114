"""Runnable streaming jobs: each processes everything landed under ``tables_dir``
with an ``availableNow`` trigger and returns the resulting table.

Outputs and checkpoints go to a fresh folder under the shared checkpoint folder;
running a job again with the same folders resumes after the last committed
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.plans.market_data import TRADE_OHLC_BARS_SQL
from eventcast.plans.sqlparts import DISTINCT_TRADES_CTE, FLAT_BARS_CTE
from eventcast.session import new_run_dir
from eventcast.sources.tables import Tables
from eventcast.sources.ticker_feed import QUOTE_COLUMNS
from eventcast.streaming import quotes, sync, trades
from eventcast.streaming.common import fold_updates, half_of_landed, landed_stream


def ingest_ticker_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every parsed ticker message to a table, exactly once."""
    out = out_dir or new_run_dir(spark, "ingest_ticker_stream")
    quotes.ingest_ticker_stream(landed_stream(spark, tables_dir, "ticker_messages"), out,
                                f"{out}/_checkpoints")
    return spark.read.parquet(f"{out}/quotes").select(*QUOTE_COLUMNS)


def latest_quotes_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest ticker-channel quote per market, kept by a stateful stream."""
    out = out_dir or new_run_dir(spark, "latest_quotes_stream")
    quotes.latest_quotes_stream(landed_stream(spark, tables_dir, "ticker_messages"), f"{out}/table",
                                f"{out}/_checkpoint")
    return quotes.read_latest_quotes(spark, f"{out}/table")


def ingest_trades_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed trades streamed into a table with one row per trade id."""
    out = out_dir or new_run_dir(spark, "ingest_trades_stream")
    trades.ingest_trades_stream(landed_stream(spark, tables_dir, "trades"), f"{out}/table",
                                f"{out}/_checkpoint")
    return trades.read_trade_table(spark, f"{out}/table")


def trade_bars_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """OHLC bars kept current from the landed trades, late trades included."""
    out = out_dir or new_run_dir(spark, "trade_bars_stream")
    trades.trade_bars_stream(landed_stream(spark, tables_dir, "trades"), f"{out}/table",
                             f"{out}/_checkpoint")
    return trades.read_bars(spark, f"{out}/table")


def compact_update_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest quotes and trade bars, each folded into one snapshot with a single row per key.

    Both streams first take in what has landed, in two parts where it landed in several files. Run
    again with the same ``out_dir``, they go on where they stopped.
    """
    out = out_dir or new_run_dir(spark, "compact_update_log")
    feed, landed = (landed_stream(spark, tables_dir, name, half_of_landed(spark, tables_dir, name))
                    for name in ("ticker_messages", "trades"))
    quotes.latest_quotes_stream(feed, f"{out}/quotes", f"{out}/_checkpoints/quotes")
    trades.trade_bars_stream(landed, f"{out}/bars", f"{out}/_checkpoints/bars")
    fold_updates(spark, f"{out}/quotes", ["market_ticker"], quotes.LATEST_SCHEMA)
    fold_updates(spark, f"{out}/bars", trades.BAR_KEY, trades.BAR_SCHEMA)
    latest = quotes.read_latest_quotes(spark, f"{out}/quotes").withColumn("table_name", F.lit("latest_quotes"))
    bars = trades.read_bars(spark, f"{out}/bars").withColumnRenamed("ticker", "market_ticker")
    return (latest.unionByName(bars.withColumn("table_name", F.lit("trade_bars")), allowMissingColumns=True)
            .select("table_name", "market_ticker", "period_interval", "end_period_ts", *quotes.LATEST_COLUMNS[1:],
                    *[f"price_{p}" for p in ("open", "high", "low", "close")], "n_trades"))


def sync_markets_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Market sync applied once per landed sync run; returns the final markets table."""
    out = out_dir or new_run_dir(spark, "sync_markets_stream")
    t = Tables(spark, tables_dir)
    sync.sync_markets_stream(landed_stream(spark, tables_dir, "market_pages"), out,
                             f"{out}/_checkpoint", t.markets, t.sync_state)
    return sync.read_markets(spark, out, t.markets)


def sync_candles_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Candle load applied once per micro-batch of landed responses; returns the bars."""
    out = out_dir or new_run_dir(spark, "sync_candles_stream")
    t = Tables(spark, tables_dir)
    sync.sync_candles_stream(landed_stream(spark, tables_dir, "candle_responses"), out,
                             f"{out}/_checkpoint", t.candlesticks, t.markets)
    return sync.read_candles(spark, out, t.candlesticks)


# --- SQL statements of the final tables (DuckDB) ----------------------------------------

INGEST_TICKER_STREAM_SQL = """
WITH m AS (SELECT received_at, conn_id, value::JSON AS j FROM ticker_messages
           WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT')
SELECT received_at, conn_id, CAST(j->>'seq' AS BIGINT) AS seq,
       j->'msg'->>'market_ticker' AS market_ticker, CAST(j->'msg'->>'price' AS INTEGER) AS price,
       CAST(j->'msg'->>'yes_bid' AS INTEGER) AS yes_bid, CAST(j->'msg'->>'yes_ask' AS INTEGER) AS yes_ask,
       CAST(j->'msg'->>'volume' AS BIGINT) AS volume,
       CAST(j->'msg'->>'open_interest' AS BIGINT) AS open_interest,
       make_timestamp(CAST(j->'msg'->>'ts' AS BIGINT) * 1000000) AS ts
FROM m WHERE j->>'type' = 'ticker'"""

LATEST_QUOTES_STREAM_SQL = "WITH q AS (" + INGEST_TICKER_STREAM_SQL + """)
SELECT market_ticker, ts, price, yes_bid, yes_ask, volume, open_interest, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY market_ticker
                               ORDER BY ts DESC NULLS LAST, received_at, conn_id, seq) AS rn
  FROM q) WHERE rn = 1"""

COMPACT_UPDATE_LOG_SQL = f"""
SELECT 'latest_quotes' AS table_name, market_ticker, CAST(NULL AS INTEGER) AS period_interval,
       CAST(NULL AS TIMESTAMP) AS end_period_ts, ts, price, yes_bid, yes_ask, volume, open_interest, received_at,
       CAST(NULL AS INTEGER) AS price_open, CAST(NULL AS INTEGER) AS price_high, CAST(NULL AS INTEGER) AS price_low,
       CAST(NULL AS INTEGER) AS price_close, CAST(NULL AS BIGINT) AS n_trades
FROM ({LATEST_QUOTES_STREAM_SQL})
UNION ALL
SELECT 'trade_bars', ticker, period_interval, end_period_ts, NULL, NULL, NULL, NULL, volume, NULL, NULL,
       price_open, price_high, price_low, price_close, n_trades
FROM ({TRADE_OHLC_BARS_SQL})"""

INGEST_TRADES_STREAM_SQL = "WITH " + DISTINCT_TRADES_CTE + "\nSELECT * FROM trades1"

TRADE_BARS_STREAM_SQL = TRADE_OHLC_BARS_SQL

SYNC_CANDLES_STREAM_SQL = "WITH " + FLAT_BARS_CTE + """,
req AS (SELECT response_id, requested_at FROM candle_responses),
first_bar AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT v.ticker, v.period_interval, v.end_period_ts, v.price_open, v.price_high, v.price_low,
           v.price_close, v.volume, v.open_interest,
           row_number() OVER (PARTITION BY v.ticker, v.period_interval, v.end_period_ts
                              ORDER BY r.requested_at, v.response_id) AS rn
    FROM valid v JOIN req r USING (response_id)) WHERE rn = 1
)
SELECT * FROM candlesticks
UNION ALL
SELECT f.* FROM first_bar f
WHERE NOT EXISTS (SELECT 1 FROM candlesticks s WHERE s.ticker = f.ticker
                  AND s.period_interval = f.period_interval AND s.end_period_ts = f.end_period_ts)"""
