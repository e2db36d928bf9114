"""Arbitrage over exclusive markets and trading costs on hand cases. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventcast.operators.quotes import exclusive_event_arbitrage, trading_costs
from eventcast.operators.running import running_total
from eventcast.schemas import MARKET_EVENTS, ORDERBOOK_SNAPSHOTS, TRADES
from tests.helpers import market_row, markets_df, ts


def at(minute: int, day: int = 1):
    return ts(f"2024-03-0{day} 10:{minute:02}")


def test_running_totals_go_on_over_days(spark):
    rows = [("A", at(1), 1), ("A", at(2), 2), ("A", at(0, 2), 4), ("A", at(0, 5), 8), ("B", at(0, 5), 16)]
    found = running_total(spark.createDataFrame(rows, "k string, ts timestamp, v int"), "k", "ts", "v", "total")
    assert [r.total for r in found.orderBy("k", "ts").collect()] == [1, 3, 7, 15, 16]


def test_stretches_above_the_payout(spark):
    markets = markets_df(spark, [market_row("A", close_time=at(30, 2)), market_row("B", close_time=at(20, 2)),
                                 market_row("C"), market_row("D", event_ticker="E2", close_time=at(30))])
    event = {c: None for c in MARKET_EVENTS.fieldNames()}
    events = spark.createDataFrame([tuple((event | {"event_ticker": e, "mutually_exclusive": x}).values())
                                    for e, x in (("E1", True), ("E1", True), ("E2", False), ("E3", None))], MARKET_EVENTS)
    levels = [("A", at(1), "yes", 60, 5), ("A", at(1), "yes", 60, 5), ("A", at(1), "yes", 99, 0),
              ("B", at(2), "yes", 40, 5),                              # 100 is not above the payout
              ("B", at(3), "yes", 45, 5), ("A", at(4), "yes", 70, 5),  # 105, then 115: one stretch
              ("A", at(5), "yes", 50, 5), ("B", at(5), "yes", 60, 5),  # 110, taking effect together
              ("A", at(6), "no", 50, 5),                               # nobody bids for yes
              ("A", at(7), "yes", 41, 5),                              # 101 until B closes a day later
              ("B", at(25, 2), "yes", 99, 5), ("C", at(1), "yes", 99, 5), ("D", at(1), "yes", 150, 5)]
    found = exclusive_event_arbitrage(markets, events, spark.createDataFrame(levels, ORDERBOOK_SNAPSHOTS))
    plain = [(r.event_ticker, r.start_ts, r.end_ts, r.peak_sum) for r in found.orderBy("start_ts").collect()]
    assert plain == [("E1", *(t.replace(tzinfo=None) for t in times), peak) for times, peak in
                     (((at(3), at(6)), 115), ((at(7), at(20, 2)), 101))]


def test_costs_need_a_quote_strictly_before_and_after(spark):
    levels = [("A", t, side, price, 1) for t, yes, no in ((at(1), 40, 50), (at(5), 50, 40), (at(3, 2), 60, 39))
              for side, price in (("yes", yes), ("no", no))] + [("A", at(4), "yes", 99, 1)]  # mids 45, 55, 60.5
    trades = [(1, "A", at(2), 50, 3, "yes", at(2)), (1, "A", at(2), 50, 3, "yes", at(9)),
              (2, "A", at(5), 44, 1, "no", at(5)),   # between the quotes around its own moment
              (3, "A", at(1), 50, 1, "yes", at(2)), (4, "A", at(3, 2), 50, 1, "yes", at(2)),
              (5, "A", at(2), None, 1, "yes", at(2)), (6, "A", at(2), 50, 0, "yes", at(2)),
              (7, "A", at(2), 50, 1, "YES", at(2)), (8, "B", at(2), 50, 1, "yes", at(2))]
    snapshots = spark.createDataFrame(levels, ORDERBOOK_SNAPSHOTS)
    [row] = trading_costs(spark.createDataFrame(trades, TRADES), snapshots).collect()
    assert tuple(row) == ("A", 2, 4, (3 * 5 + 1) / 4, (3 * 10 - 15.5) / 4, (3 * -5 + 16.5) / 4)
    assert trading_costs(spark.createDataFrame(trades, TRADES), snapshots.where(F.lit(False))).count() == 0
