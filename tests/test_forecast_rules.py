"""Hand cases for the as-of match behind the Brier report, in both matching modes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventcast.operators import forecasts as fc
from eventcast.operators.asof import asof_latest
from tests.helpers import candles_df, markets_df, market_row, ts

CLOSE = ts("2024-03-01 12:00")
SYNCED = ts("2024-03-02 00:00")

# Markets close at 12:00; the 15m horizon cuts off at 11:45 and wants 1-minute bars.
MARKETS = [
    market_row("A", result="yes", close_time=CLOSE, candles_synced_at=SYNCED),
    market_row("B", result="no", close_time=CLOSE, candles_synced_at=SYNCED),
    market_row("C", result="yes", close_time=CLOSE, candles_synced_at=SYNCED),
    market_row("D", result="yes", close_time=CLOSE, candles_synced_at=SYNCED),
    market_row("E", result="void", close_time=CLOSE, candles_synced_at=SYNCED),
    market_row("F", result=None, close_time=CLOSE, candles_synced_at=SYNCED),
    market_row("G", result="yes", close_time=CLOSE, candles_synced_at=None),
    market_row("H", result="no", close_time=CLOSE, candles_synced_at=SYNCED),
    market_row("I", result="yes", close_time=None, candles_synced_at=SYNCED),
    market_row("J", result="yes", close_time=CLOSE, candles_synced_at=SYNCED),
]
CANDLES = [
    ("A", 1, "2024-03-01 11:44", 70), ("A", 1, "2024-03-01 11:45", 80), ("A", 1, "2024-03-01 11:46", 99),
    ("B", 1, "2024-03-01 11:30", 30),
    ("C", 1, "2024-03-01 10:50", 60), ("C", 60, "2024-03-01 11:00", 65),
    ("D", 1, "2024-03-01 11:40", 90), ("D", 1, "2024-03-01 11:45", None),
    ("E", 1, "2024-03-01 11:45", 50),
    ("F", 1, "2024-03-01 11:45", 40),
    ("G", 1, "2024-03-01 11:45", 40),
    ("H", 1, "2024-03-01 11:00", 20), ("H", 60, "2024-03-01 11:00", 25),
    ("I", 1, "2024-03-01 11:45", 40),
    ("J", 1, "2024-03-01 11:50", 40),
]


@pytest.fixture(scope="module")
def pairs(spark):
    m, c = markets_df(spark, MARKETS), candles_df(spark, CANDLES)
    out = {}
    for mode in fc.MODES:
        rows = fc.forecast_pairs(m, c, mode).where(F.col("interval") == "15m").collect()
        out[mode] = {r.ticker: r.price_close for r in rows}
    return out


def test_latest_mode_drops_newer_other_period_and_unpriced_bars(pairs):
    # C: a newer hourly bar hides the minute bar; D: the latest bar has no price.
    assert pairs["latest"] == {"A": 80, "B": 30, "E": 50, "H": 20}


def test_usable_mode_falls_back_to_earlier_priced_bar_of_own_period(pairs):
    assert pairs["usable"] == {"A": 80, "B": 30, "C": 60, "D": 90, "E": 50, "H": 20}


def test_brier_scores_of_the_hand_cases(spark):
    m, c = markets_df(spark, MARKETS), candles_df(spark, CANDLES)
    latest = {r.interval: r for r in fc.brier_by_horizon(m, c, "latest").collect()}
    usable = {r.interval: r for r in fc.brier_by_horizon(m, c, "usable").collect()}
    assert latest["15m"].n_markets == 4 and latest["15m"].brier_score == pytest.approx(0.105)
    assert usable["15m"].n_markets == 6 and usable["15m"].brier_score == pytest.approx(0.59 / 6)


def test_rows_come_in_horizon_order(spark):
    m, c = markets_df(spark, MARKETS), candles_df(spark, CANDLES)
    names = [r.interval for r in fc.brier_by_horizon(m, c, "usable").collect()]
    order = [h[0] for h in fc.HORIZONS]
    assert names == sorted(names, key=order.index)


def test_candles_after_the_cutoff_never_change_a_forecast(spark):
    m = markets_df(spark, MARKETS)
    base = candles_df(spark, CANDLES)
    later = candles_df(spark, CANDLES + [("A", 1, "2024-03-01 11:59", 1), ("B", 60, "2024-03-01 12:00", 2)])
    a = sorted(fc.forecast_pairs(m, base, "latest").where("interval = '15m'").collect())
    b = sorted(fc.forecast_pairs(m, later, "latest").where("interval = '15m'").collect())
    assert a == b


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400, 30 * 86400])
def test_asof_result_does_not_depend_on_bucket_width(spark, bucket_seconds):
    # Facts spread over several days; probes at various times including exact ties.
    facts = spark.createDataFrame(
        [("k", ts(f"2024-03-0{d} {h:02d}:00"), d * 100 + h) for d in range(1, 6) for h in (0, 7, 23)]
        + [("hot", ts("2024-03-01 00:00") + __import__("datetime").timedelta(minutes=i), i)
           for i in range(0, 5000, 7)],
        "k string, t timestamp, v int")
    probes = spark.createDataFrame(
        [("k", ts("2024-03-03 07:00")), ("k", ts("2024-03-09 00:00")), ("k", ts("2024-02-01 00:00")),
         ("hot", ts("2024-03-02 10:00")), ("hot", ts("2024-03-04 00:00")), ("none", ts("2024-03-01 00:00"))],
        "k string, at timestamp")
    got = asof_latest(probes, facts, "k", F.col("at"), F.col("t"), {"v": (F.col("v"), None)},
                      bucket_seconds=bucket_seconds)
    rows = {(r.k, r.at): r.v for r in got.collect()}
    fl = facts.collect()
    for p in probes.collect():
        cands = [f for f in fl if f.k == p.k and f.t <= p.at]
        want = max(cands, key=lambda f: f.t).v if cands else None
        assert rows[(p.k, p.at)] == want
