"""Physical-plan checks: the reports stay in the JVM and never form all pairs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from eventcast.operators.candle_load import one_bar_per_key
from eventcast.operators.trades import trade_ohlc_bars
from eventcast.plans import reports, search
from eventcast.sources.tables import read_table
from tests.conftest import data_root


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("plan", [reports.brier_by_horizon, reports.brier_by_horizon_usable,
                                  reports.brier_from_trades, reports.brier_by_volume_bucket])
def test_reports_use_no_python_and_no_cartesian_product(spark, plan):
    text = plan_text(plan(spark, os.path.join(data_root(), "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_narrow_searches_push_filters_into_the_scan(spark):
    text = plan_text(search.search_markets(spark, os.path.join(data_root(), "sf0.01"), **search.MARKET_REQUEST))
    assert "EqualTo(status,finalized)" in text
    assert "GreaterThanOrEqual(close_time" in text


def test_reports_read_the_candles_once(spark):
    for plan in (reports.brier_by_horizon, reports.brier_by_horizon_usable):
        text = plan_text(plan(spark, os.path.join(data_root(), "sf0.01")))
        assert text.count("candlesticks.parquet") == 1 and "Window" not in text


def test_trades_are_shuffled_once_and_not_once_per_period(spark, sf0001):
    text = plan_text(trade_ohlc_bars(read_table(spark, sf0001, "trades")))
    assert text.index("Generate") < text.index("Exchange")


def test_bars_are_shuffled_before_repeated_keys_are_combined(spark, sf0001):
    tree = plan_text(one_bar_per_key(read_table(spark, sf0001, "candlesticks"))).split("\n\n")[0]
    assert "Aggregate" not in tree[tree.index("Exchange"):]
