"""Hand cases for the market sync and candle load rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventcast.operators import candle_load as cl
from eventcast.operators import markets as mk
from eventcast.operators.ranking import global_row_number
from eventcast.plans.sync import run_candle_load
from eventcast.schemas import LANDED_MARKET_COLUMNS, SYNC_STATE
from eventcast.sources.tables import Tables
from tests.helpers import candles_df, markets_df, market_row, ts


def incoming_df(spark, rows):
    """Normalized landed rows with provenance; ``rows`` are market dicts plus provenance keys."""
    cols = ["page_id", "page_no", "position", "fetched_at"] + LANDED_MARKET_COLUMNS + ["is_mve"]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ("page_id long, page_no int, position int, fetched_at timestamp, ticker string, "
              "event_ticker string, market_type string, created_time timestamp, "
              "updated_time timestamp, open_time timestamp, close_time timestamp, "
              "latest_expiration_time timestamp, status string, volume long, volume_fp string, "
              "result string, open_interest long, open_interest_fp string, "
              "settlement_ts timestamp, is_mve boolean")
    return spark.createDataFrame(data, schema)


def test_upsert_overwrites_landed_fields_and_keeps_local_ones(spark):
    stored = markets_df(spark, [market_row("A", volume=5, result="yes", category="Sports",
                                           series_ticker="S", candles_synced_at=ts("2024-03-02 00:00"))])
    inc = incoming_df(spark, [
        {**market_row("A", volume=9, result=None), "page_id": 1, "page_no": 1, "position": 0,
         "fetched_at": ts("2024-06-01 00:00")},
        {**market_row("B"), "page_id": 1, "page_no": 1, "position": 1, "fetched_at": ts("2024-06-01 00:00")},
    ])
    out = {r.ticker: r for r in mk.upsert_markets(stored, inc).collect()}
    assert out["A"].volume == 9 and out["A"].result is None
    assert (out["A"].category, out["A"].series_ticker) == ("Sports", "S")
    assert out["A"].candles_synced_at == dt.datetime(2024, 3, 2)
    assert out["B"].category is None and out["B"].candles_synced_at is None


def test_upsert_newest_version_wins_and_is_idempotent(spark):
    stored = markets_df(spark, [market_row("Z")])
    inc = incoming_df(spark, [
        {**market_row("A", volume=1, updated_time=ts("2024-05-01 00:00")), "page_id": 2, "page_no": 2,
         "position": 5, "fetched_at": ts("2024-06-02 00:00")},
        {**market_row("A", volume=2, updated_time=ts("2024-05-02 00:00")), "page_id": 1, "page_no": 1,
         "position": 0, "fetched_at": ts("2024-06-01 00:00")},
        {**market_row("A", volume=3, updated_time=None), "page_id": 3, "page_no": 3, "position": 0,
         "fetched_at": ts("2024-06-03 00:00")},
    ])
    once = mk.upsert_markets(stored, inc)
    assert {r.ticker: r.volume for r in once.collect()} == {"Z": 10, "A": 2}
    twice = mk.upsert_markets(once, inc)
    assert sorted(once.collect()) == sorted(twice.collect())
    empty = inc.where(F.lit(False))
    assert sorted(mk.upsert_markets(stored, empty).collect()) == sorted(stored.collect())


def test_sync_bound_uses_watermark_or_first_run_lookback(spark):
    now = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    empty = spark.createDataFrame([], SYNC_STATE)
    r = mk.sync_lower_bound(empty, now).first()
    assert r.bound == dt.datetime(2024, 3, 8) and r.first_run
    state = spark.createDataFrame([("markets_last_sync", "3", ts("2024-03-09 12:00"))], SYNC_STATE)
    r = mk.sync_lower_bound(state, now).first()
    assert r.bound == dt.datetime(2024, 3, 9, 6) and not r.first_run


def test_settled_filter_keeps_null_and_negative_volume(spark):
    objs = spark.createDataFrame(
        [("a", "settled", None, 0, "2024-06-01T00:00:00Z"), ("b", "finalized", False, 5, "2024-06-01T00:00:00Z"),
         ("c", "settled", None, -1, "2024-06-01T00:00:00+00:00"), ("d", "settled", None, None, "2024-06-01T00:00:00.5Z"),
         ("e", "settled", True, 5, "2024-06-01T00:00:00Z"), ("f", "closed", None, 5, "2024-06-01T00:00:00Z"),
         ("g", "settled", None, 5, "2024-05-01T00:00:00Z"), ("h", "settled", None, 5, "not a time")],
        "ticker string, status string, is_mve boolean, volume long, settlement_ts string")
    kept = {r.ticker for r in mk.settled_markets(objs, ts("2024-05-31 17:00")).collect()}
    assert kept == {"b", "c", "d"}


def test_insert_keeps_stored_bars_and_reports_only_new_keys(spark):
    stored = candles_df(spark, [("A", 1, "2024-03-01 11:45", 80)])
    incoming = candles_df(spark, [("A", 1, "2024-03-01 11:45", 81), ("A", 1, "2024-03-01 11:46", 99),
                                  ("A", 1, "2024-03-01 11:46", 98)])
    new = cl.insert_new_candles(stored, incoming).collect()
    assert [(r.end_period_ts.minute, r.price_close) for r in new] == [(46, 99)]
    again = cl.insert_new_candles(stored.unionByName(cl.insert_new_candles(stored, incoming)), incoming)
    assert again.count() == 0


def test_complete_tickers_need_all_three_periods(spark):
    resp = spark.createDataFrame(
        [(1, ts("2024-03-01 00:00"), p, 0, 0, "A,B", 200, '{"markets": []}') for p in (1, 60, 1440)]
        + [(4, ts("2024-03-01 00:00"), 1, 0, 0, "C", 200, '{"markets": []}'),
           (5, ts("2024-03-01 00:00"), 60, 0, 0, "C", 500, '{"error": {}}'),
           (6, ts("2024-03-01 00:00"), 1440, 0, 0, "C", 200, '{"markets": [')],
        "response_id long, requested_at timestamp, period_interval int, start_ts long, end_ts long, "
        "market_tickers string, http_status int, body string")
    assert {r.ticker for r in cl.complete_tickers(resp).collect()} == {"A", "B"}
    markets = markets_df(spark, [market_row("A"), market_row("B", candles_synced_at=ts("2024-01-01 00:00")),
                                 market_row("C")])
    now = ts("2024-03-05 00:00")
    out = {r.ticker: r.candles_synced_at for r in cl.mark_synced(markets, cl.complete_tickers(resp), now).collect()}
    assert out == {"A": dt.datetime(2024, 3, 5), "B": dt.datetime(2024, 3, 5), "C": None}


def test_backfill_batches_of_26_with_shared_windows(spark):
    rows = [market_row(f"M{i:02d}", close_time=ts("2024-03-01 10:00") + dt.timedelta(minutes=i))
            for i in range(53)]
    rows.append(market_row("Q", close_time=None))
    rows.append(market_row("S", status="settled", close_time=ts("2024-03-01 10:00")))
    plan = cl.plan_candle_backfill(markets_df(spark, rows)).collect()
    sizes = {r.batch: r.n_markets for r in plan}
    assert sizes == {1: 26, 2: 26, 3: 1}
    first = [r for r in plan if r.batch == 1]
    assert {r.end_ts for r in first} == {int(ts("2024-03-01 10:52").timestamp())}
    starts = {r.period_interval: r.start_ts for r in first}
    earliest = int(ts("2024-03-01 10:27").timestamp())
    assert starts == {1: earliest - 9000, 60: earliest - 432000, 1440: earliest - 2592000}
    assert first[0].tickers.split(",")[0] == "M52"


def test_global_row_number_matches_a_single_window(spark):
    df = spark.createDataFrame([(i % 7, f"t{i:03d}") for i in range(200)], "v int, t string")
    got = global_row_number(df, [F.col("v"), F.col("t")], "r", partitions=5).collect()
    want = sorted(df.collect(), key=lambda r: (r.v, r.t))
    assert sorted((r.r, r.v, r.t) for r in got) == [(i + 1, r.v, r.t) for i, r in enumerate(want)]


def test_set_aside_bars_name_their_request_and_others_only_its_digest(spark, tmp_path, sf0001):
    t = Tables(spark, sf0001)
    run_candle_load(spark, t.candlesticks, t.markets.limit(0), t.candle_responses, F.lit("2024-07-01").cast("timestamp"), str(tmp_path))
    bad = spark.read.parquet(f"{tmp_path}/quarantine/bars.parquet")
    assert bad.join(t.candle_responses, ["response_id", "market_tickers"]).count() == bad.count() > 0
    assert "market_tickers" not in spark.read.parquet(f"{tmp_path}/bars.parquet").columns
