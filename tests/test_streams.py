"""Streams equal their batch results, also when the input lands in steps across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from eventcast.operators.trades import distinct_trades, trade_ohlc_bars
from eventcast.plans.streams import compact_update_log
from eventcast.sources.tables import read_table
from eventcast.sources.ticker_feed import ticker_quotes
from eventcast.streaming import quotes, trades
from eventcast.schemas import TRADES
from eventcast.streaming.common import fold_updates, landed_stream
from tests.conftest import data_root
from tests.helpers import ts
from tests.test_plans import plan_text


def land_in_parts(src_file: str, dest_dir: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files in row (landing) order; returns their paths."""
    table = pq.read_table(src_file)
    n = table.num_rows
    paths = []
    os.makedirs(dest_dir, exist_ok=True)
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append(os.path.join(dest_dir, f"part-{i:03d}.parquet"))
        pq.write_table(chunk, paths[-1])
    return paths


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="eventcast-stream-")


def staged(spark, work, name, parts=3):
    """Land the first part only; returns a function that lands the rest."""
    src = os.path.join(data_root(), "sf0.01", f"{name}.parquet")
    tmp = os.path.join(work, "staging")
    files = land_in_parts(src, tmp, parts)
    landing = os.path.join(work, "tables", f"{name}.parquet")
    os.makedirs(landing)
    os.link(files[0], os.path.join(landing, os.path.basename(files[0])))

    def land_rest():
        for f in files[1:]:
            os.link(f, os.path.join(landing, os.path.basename(f)))
    return os.path.join(work, "tables"), land_rest


def test_trade_bars_stream_survives_restart(spark, work):
    tables, land_rest = staged(spark, work, "trades")
    out, ck = f"{work}/bars", f"{work}/ck"
    trades.trade_bars_stream(landed_stream(spark, tables, "trades", 1), out, ck)
    land_rest()
    trades.trade_bars_stream(landed_stream(spark, tables, "trades", 1), out, ck)
    trades.trade_bars_stream(landed_stream(spark, tables, "trades", 1), out, ck)
    got = sorted(trades.read_bars(spark, out).collect())
    want = sorted(trade_ohlc_bars(read_table(spark, tables, "trades")).collect())
    assert got == want


def test_folding_twice_and_between_micro_batches_changes_nothing(spark, work):
    tables, land_rest = staged(spark, work, "trades")
    out, ck, key = f"{work}/bars", f"{work}/ck", trades.BAR_KEY
    fold_updates(spark, out, key, trades.BAR_SCHEMA)
    for step in (lambda: None, land_rest):
        step()
        trades.trade_bars_stream(landed_stream(spark, tables, "trades", 1), out, ck)
        fold_updates(spark, out, key, trades.BAR_SCHEMA)
        fold_updates(spark, out, key, trades.BAR_SCHEMA)
        want = sorted(trade_ohlc_bars(read_table(spark, tables, "trades")).collect())
        assert sorted(trades.read_bars(spark, out).collect()) == want
    assert spark.read.parquet(f"{out}/folds").count() == 2


def test_bars_follow_an_earlier_copy_that_comes_late(spark, work):
    def batch(number, *rows):
        trades.update_bars(spark.createDataFrame([(i, "A", ts(t), p, 1, "yes", ts(at)) for i, t, p, at in rows], TRADES), number, work)

    batch(0, (1, "2024-03-01 10:00", 40, "2024-03-02 00:00"), (2, "2024-03-01 10:00", 50, "2024-03-02 00:00"))
    batch(1, (1, "2024-03-03 10:00", 60, "2024-03-01 12:00"), (2, "2024-03-01 10:00", 99, "2024-03-05 00:00"))
    batch(1, (1, "2024-03-03 10:00", 60, "2024-03-01 12:00"), (2, "2024-03-01 10:00", 99, "2024-03-05 00:00"))
    found = {(str(r.end_period_ts), r.price_close, r.n_trades) for r in trades.read_bars(spark, work).where("period_interval = 1440").collect()}
    assert found == {("2024-03-02 00:00:00", 50, 1), ("2024-03-04 00:00:00", 60, 1)}


def test_log_of_one_micro_batch_is_read_without_a_shuffle(spark, work, sf0001):
    trades.update_bars(read_table(spark, sf0001, "trades"), 0, work)
    assert "Exchange" not in plan_text(trades.read_bars(spark, work))


def test_many_landed_files_take_two_micro_batches_to_compact(spark, work):
    for name in ("trades", "ticker_messages"):
        land_in_parts(os.path.join(data_root(), "sf0.001", f"{name}.parquet"), f"{work}/tables/{name}.parquet", 5)
    found = compact_update_log(spark, f"{work}/tables", f"{work}/out")
    assert found.count() == compact_update_log(spark, os.path.join(data_root(), "sf0.001")).count()
    for table in ("quotes", "bars"):
        assert spark.read.parquet(f"{work}/out/{table}/updates").select("batch").distinct().count() == 2


def test_trade_table_stream_keeps_one_row_per_id_across_restarts(spark, work):
    tables, land_rest = staged(spark, work, "trades")
    out, ck = f"{work}/trades", f"{work}/ck"
    trades.ingest_trades_stream(landed_stream(spark, tables, "trades", 1), out, ck)
    land_rest()
    trades.ingest_trades_stream(landed_stream(spark, tables, "trades", 1), out, ck)
    got = trades.read_trade_table(spark, out)
    assert got.count() == got.select("trade_id").distinct().count()
    assert sorted(got.collect()) == sorted(distinct_trades(read_table(spark, tables, "trades")).collect())


def test_replayed_batch_rewrites_the_same_rows(spark, work):
    tables, land_rest = staged(spark, work, "trades", parts=2)
    land_rest()
    batch = read_table(spark, tables, "trades")
    out = f"{work}/replay"
    trades.append_new_trades(batch, 0, out)
    trades.append_new_trades(batch, 0, out)
    assert trades.read_trade_table(spark, out).count() == distinct_trades(batch).count()


def test_ticker_streams_survive_restart(spark, work):
    tables, land_rest = staged(spark, work, "ticker_messages")
    out, ck = f"{work}/feed", f"{work}/ck"
    quotes.ingest_ticker_stream(landed_stream(spark, tables, "ticker_messages", 1), out, ck)
    quotes.latest_quotes_stream(landed_stream(spark, tables, "ticker_messages", 1), f"{out}/latest",
                                f"{ck}/latest")
    land_rest()
    quotes.ingest_ticker_stream(landed_stream(spark, tables, "ticker_messages", 1), out, ck)
    quotes.latest_quotes_stream(landed_stream(spark, tables, "ticker_messages", 1), f"{out}/latest",
                                f"{ck}/latest")
    batch = read_table(spark, tables, "ticker_messages")
    assert spark.read.parquet(f"{out}/quotes").count() == ticker_quotes(batch).count()
    got = sorted(quotes.read_latest_quotes(spark, f"{out}/latest").collect())
    want = sorted(quotes.latest_quotes(ticker_quotes(batch)).select(*quotes.LATEST_COLUMNS).collect())
    assert got == want
