"""Table schemas and the fixed parameter tables of the forecasting jobs."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS, B, D = (T.StringType(), T.IntegerType(), T.LongType(),
                     T.TimestampType(), T.BooleanType(), T.DoubleType())


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Forecast horizons: (name, minutes before close, candle period in minutes).
HORIZONS = [
    ("15m", 15, 1),
    ("30m", 30, 1),
    ("1h", 60, 1),
    ("2h", 120, 1),
    ("4h", 240, 60),
    ("12h", 720, 60),
    ("24h", 1440, 60),
    ("2d", 2880, 60),
    ("4d", 5760, 60),
    ("1w", 10080, 1440),
    ("2w", 20160, 1440),
]

# Candle periods in minutes with the look-back before close that a backfill requests.
LOOKBACK_SECONDS = [
    (1, 9000),        # 1-minute bars, 2.5 hours
    (60, 432000),     # hourly bars, 5 days
    (1440, 2592000),  # daily bars, 30 days
]
PERIODS = [p for p, _ in LOOKBACK_SECONDS]

BACKFILL_BATCH_SIZE = 26          # markets per candle request
SYNC_OVERLAP_HOURS = 6            # re-read window before the last market sync
FIRST_SYNC_LOOKBACK_HOURS = 48    # look-back when no sync has run yet
SYNC_STATE_KEY = "markets_last_sync"
REQUEST_TICKER_CAP = 100          # exchange cap on tickers per candle request
REQUEST_CANDLE_CAP = 10000        # exchange cap on candles per candle request

MARKETS = _schema(
    ("ticker", S), ("event_ticker", S), ("market_type", S),
    ("created_time", TS), ("updated_time", TS), ("open_time", TS), ("close_time", TS),
    ("latest_expiration_time", TS), ("status", S), ("volume", L), ("volume_fp", S),
    ("result", S), ("open_interest", L), ("open_interest_fp", S), ("settlement_ts", TS),
    ("series_ticker", S), ("category", S), ("candles_synced_at", TS),
)
MARKET_COLUMNS = MARKETS.fieldNames()
# The 15 fields a market listing supplies; the last three are kept locally.
LANDED_MARKET_COLUMNS = MARKET_COLUMNS[:15]
KEPT_MARKET_COLUMNS = MARKET_COLUMNS[15:]
REQUIRED_MARKET_COLUMNS = [
    "ticker", "event_ticker", "market_type", "created_time", "open_time", "status",
    "volume", "volume_fp", "open_interest", "open_interest_fp",
]
MARKET_TIME_COLUMNS = [
    "created_time", "updated_time", "open_time", "close_time",
    "latest_expiration_time", "settlement_ts",
]

CANDLESTICKS = _schema(
    ("ticker", S), ("period_interval", I), ("end_period_ts", TS),
    ("price_open", I), ("price_high", I), ("price_low", I), ("price_close", I),
    ("volume", L), ("open_interest", L),
)
CANDLE_COLUMNS = CANDLESTICKS.fieldNames()
CANDLE_KEY = ["ticker", "period_interval", "end_period_ts"]

SYNC_STATE = _schema(("key", S), ("value", S), ("updated", TS))

SERIES = _schema(
    ("series_ticker", S), ("title", S), ("category", S), ("frequency", S),
    ("tags", T.ArrayType(S)), ("product_metadata", S),
)

MARKET_EVENTS = _schema(
    ("event_ticker", S), ("series_ticker", S), ("title", S), ("sub_title", S),
    ("category", S), ("status", S), ("mutually_exclusive", B), ("strike_date", TS),
    ("milestones", T.ArrayType(S)),
)

MARKET_PAGES = _schema(
    ("page_id", L), ("run_id", L), ("page_no", I), ("fetched_at", TS),
    ("request", S), ("body", S),
)

CANDLE_RESPONSES = _schema(
    ("response_id", L), ("requested_at", TS), ("period_interval", I), ("start_ts", L),
    ("end_ts", L), ("market_tickers", S), ("http_status", I), ("body", S),
)

TRADES = _schema(
    ("trade_id", L), ("ticker", S), ("ts", TS), ("price", I), ("quantity", L),
    ("taker_side", S), ("landed_at", TS),
)
TRADE_COLUMNS = TRADES.fieldNames()

TICKER_MESSAGES = _schema(("received_at", TS), ("conn_id", L), ("value", S))

ORDERBOOK_SNAPSHOTS = _schema(("market_ticker", S), ("ts", TS), ("side", S), ("price", I), ("quantity", L))

TABLES = {
    "markets": MARKETS,
    "candlesticks": CANDLESTICKS,
    "sync_state": SYNC_STATE,
    "series": SERIES,
    "market_events": MARKET_EVENTS,
    "market_pages": MARKET_PAGES,
    "candle_responses": CANDLE_RESPONSES,
    "trades": TRADES,
    "ticker_messages": TICKER_MESSAGES,
    "orderbook_snapshots": ORDERBOOK_SNAPSHOTS,
}

# A market object inside a listing page, read with its times as text.
PAGE_MARKET = _schema(
    ("ticker", S), ("event_ticker", S), ("market_type", S), ("status", S), ("result", S),
    ("created_time", S), ("updated_time", S), ("open_time", S), ("close_time", S),
    ("latest_expiration_time", S), ("settlement_ts", S),
    ("volume", L), ("volume_fp", S), ("open_interest", L), ("open_interest_fp", S),
    ("is_mve", B),
)
