"""Badly typed values, late pages, other time zones and empty landings lose nothing. Inputs are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from eventcast.functions.times import latest_instant, parse_instant
from eventcast.operators.candles import candle_coverage
from eventcast.operators.ranking import global_row_number
from eventcast.operators.trades import trade_forecast_pairs
from eventcast.plans import search, sync
from eventcast.schemas import TABLES
from eventcast.sources.candle_responses import flatten_candle_responses, response_quarantine
from eventcast.sources.tables import read_table
from eventcast.sources.ticker_feed import message_quarantine, ticker_quotes
from eventcast.streaming import sync as streaming
from tests.helpers import candles_df, market_row, markets_df, ts


def test_one_bad_value_costs_one_bar(spark):
    bar = {"end_period_ts": 60, "price": {"open": 1, "high": 2, "low": 1, "close": 2}, "volume": 3, "open_interest": 4}
    body = json.dumps({"markets": [{"market_ticker": "A", "candlesticks": [bar, bar | {"volume": "many"}]}]})
    row = {"response_id": 1, "requested_at": ts("2024-06-01 00:00"), "period_interval": 1, "start_ts": 0,
           "end_ts": 60, "market_tickers": "A", "http_status": 200, "body": body}
    schema = TABLES["candle_responses"]
    responses = spark.createDataFrame([tuple(row[c] for c in schema.fieldNames())], schema)
    bars = flatten_candle_responses(responses).orderBy("volume").collect()
    assert [(b.price_close, b.volume) for b in bars] == [(2, None), (2, 3)]
    assert response_quarantine(responses).count() == 0


def test_one_bad_value_costs_no_message(spark):
    value = json.dumps({"type": "ticker", "seq": 1, "msg": {"market_ticker": "A", "price": 1.5, "volume": 7, "ts": 5}})
    messages = spark.createDataFrame([(ts("2024-06-01 00:00"), 1, value)], TABLES["ticker_messages"])
    quote = ticker_quotes(messages).first()
    assert (quote.market_ticker, quote.price, quote.volume) == ("A", None, 7)
    assert message_quarantine(messages).count() == 0


def test_time_needs_a_date(spark):
    rows = spark.createDataFrame([("12:30:00",), ("2024-01-02T12:30:00Z",), ("",)], "t string")
    assert [r[0] is None for r in rows.select(parse_instant("t")).collect()] == [True, False, True]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_latest_instant_ignores_the_local_zone(spark, zone):
    rows = spark.createDataFrame([(1_717_200_000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    before = os.environ["TZ"]
    try:
        os.environ["TZ"] = zone
        time.tzset()
        assert rows.select(F.unix_seconds(latest_instant(rows, "t"))).first()[0] == 1_717_200_000
    finally:
        os.environ["TZ"] = before
        time.tzset()


def test_syncs_without_landed_data_change_nothing(spark):
    folder = tempfile.mkdtemp(prefix="eventcast-empty-")
    markets_df(spark, [market_row("A")]).write.parquet(f"{folder}/markets.parquet")
    assert [r.ticker for r in sync.sync_markets(spark, folder).collect()] == ["A"]
    assert sync.sync_candles(spark, folder).count() == 0


def test_pages_landing_one_by_one_give_the_result_of_one_pass(spark, sf0001):
    pages = read_table(spark, sf0001, "market_pages")
    markets, state = (read_table(spark, sf0001, n) for n in ("markets", "sync_state"))
    ids = [r.page_id for r in pages.orderBy("page_id").collect()]
    order = {"at once": [ids], "page by page": [[i] for i in ids], "last page first": [[i] for i in ids[::-1]]}
    results = []
    for steps in order.values():
        out = tempfile.mkdtemp(prefix="eventcast-pages-")
        for n, step in enumerate(steps):
            streaming.apply_page_batch(pages.where(F.col("page_id").isin(step)), n, out, markets, state)
        results.append((sorted(map(str, streaming.read_markets(spark, out, markets).collect())),
                        sorted(map(str, streaming.read_sync_state(spark, out, state).collect()))))
    assert results[0] == results[1] == results[2]


def test_searches_without_filters_return_everything(spark, sf0001):
    tables = {n: read_table(spark, sf0001, n) for n in ("markets", "series", "trades", "market_events")}
    assert search.search_markets(spark, sf0001).count() == tables["markets"].count()
    assert search.search_series(spark, sf0001).count() == tables["series"].count()
    assert search.search_trades(spark, sf0001).count() == tables["trades"].select("trade_id").distinct().count()
    assert search.search_events(spark, sf0001).count() == tables["market_events"].select("event_ticker").distinct().count()


def test_row_numbers_stay_exact_with_more_columns(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), F.uuid().alias("extra"))
    numbers = global_row_number(rows, [F.col("key")]).agg(F.count_distinct("row_number"), F.max("row_number")).first()
    assert tuple(numbers) == (20_000, 20_000)


def test_coverage_window_keeps_fractions_of_seconds(spark):
    close = ts("2024-03-01 12:00") + dt.timedelta(milliseconds=500)
    markets = markets_df(spark, [market_row("A", close_time=close, candles_synced_at=close)])
    bars = candles_df(spark, [("A", 1, "2024-03-01 09:30", 50), ("A", 1, "2024-03-01 09:31", 50)])
    row = candle_coverage(markets, bars).where("period_interval = 1").first()
    assert (row.n_bars, row.n_outside) == (1, 1)


def test_forecasts_use_the_earliest_copy_of_a_trade(spark):
    close = ts("2024-03-01 12:00")
    markets = markets_df(spark, [market_row("A", close_time=close, result="yes")])
    trade = {"trade_id": 1, "ticker": "A", "ts": ts("2024-03-01 10:00"), "quantity": 1, "taker_side": "yes"}
    copies = [trade | {"price": 90, "landed_at": ts("2024-03-02 00:00")},
              trade | {"price": 40, "landed_at": ts("2024-03-01 10:01")}]
    schema = TABLES["trades"]
    trades = spark.createDataFrame([tuple(c[n] for n in schema.fieldNames()) for c in copies], schema)
    assert {r.price for r in trade_forecast_pairs(markets, trades).collect()} == {40}
