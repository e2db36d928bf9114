"""Small DataFrames built by the tests, in the stored table schemas."""

from __future__ import annotations

import datetime as dt

from eventcast.schemas import CANDLESTICKS, MARKETS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    """``'2024-03-01 11:45'`` as a UTC datetime."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def market_row(ticker: str, **kw) -> dict:
    row = {c: None for c in MARKETS.fieldNames()}
    row.update(ticker=ticker, event_ticker=kw.pop("event_ticker", "E1"), market_type="binary",
               created_time=ts("2024-02-01 00:00"), open_time=ts("2024-02-01 00:00"),
               status="finalized", volume=10, volume_fp="10.00", open_interest=5,
               open_interest_fp="5.00")
    row.update(kw)
    return row


def markets_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in MARKETS.fieldNames()) for r in rows], MARKETS)


def candles_df(spark, rows: list[tuple]):
    """Rows ``(ticker, period, end, close)``; other prices follow the close."""
    full = [(t, p, ts(e), c, c, c, c, 1, 1) for t, p, e, c in rows]
    return spark.createDataFrame(full, CANDLESTICKS)
