"""Every plan with an SQL statement of its result gives the same rows in DuckDB."""

from __future__ import annotations

import os
from functools import partial, wraps

import pytest

from eventcast.plans import history, market_data, reports, search, streams, sync
from tests.conftest import data_root
from tests.oracle import assert_same



def request(plan, filters: dict):
    """``plan`` with the filters that its SQL states."""
    return wraps(plan)(partial(plan, **filters))


PAIRS = [
    (reports.brier_by_horizon, reports.BRIER_BY_HORIZON_SQL, True),
    (reports.brier_by_horizon_usable, reports.BRIER_BY_HORIZON_USABLE_SQL, True),
    (reports.forecasts_at_horizons, reports.FORECASTS_AT_HORIZONS_SQL, False),
    (reports.forecasts_at_horizons_usable, reports.FORECASTS_AT_HORIZONS_USABLE_SQL, False),
    (reports.brier_by_category, reports.BRIER_BY_CATEGORY_SQL, True),
    (reports.brier_by_volume_threshold, reports.BRIER_BY_VOLUME_THRESHOLD_SQL, True),
    (reports.brier_by_open_interest_threshold, reports.BRIER_BY_OPEN_INTEREST_THRESHOLD_SQL, True),
    (reports.brier_by_volume_bucket, reports.BRIER_BY_VOLUME_BUCKET_SQL, True),
    (reports.calibration_by_horizon, reports.CALIBRATION_BY_HORIZON_SQL, True),
    (reports.brier_from_trades, reports.BRIER_FROM_TRADES_SQL, True),
    (reports.event_price_coherence, reports.EVENT_PRICE_COHERENCE_SQL, True),
    (reports.horizon_accuracy_gain, reports.HORIZON_ACCURACY_GAIN_SQL, True),
    (reports.taker_profit_by_price, reports.TAKER_PROFIT_BY_PRICE_SQL, False),
    (reports.orderbook_snapshot_features, reports.ORDERBOOK_SNAPSHOT_FEATURES_SQL, False),
    (reports.exclusive_event_arbitrage, reports.EXCLUSIVE_EVENT_ARBITRAGE_SQL, False),
    (reports.trading_costs, reports.TRADING_COSTS_SQL, False),
    (history.market_history, history.MARKET_HISTORY_SQL, False),
    (market_data.candles_in_range, market_data.CANDLES_IN_RANGE_SQL, False),
    (market_data.candles_in_range_with_prior, market_data.CANDLES_IN_RANGE_WITH_PRIOR_SQL, False),
    (market_data.trade_ohlc_bars, market_data.TRADE_OHLC_BARS_SQL, False),
    (market_data.candle_coverage, market_data.CANDLE_COVERAGE_SQL, False),
    (market_data.market_volume_vs_trades, market_data.MARKET_VOLUME_VS_TRADES_SQL, False),
    (request(search.search_markets, search.MARKET_REQUEST), search.SEARCH_MARKETS_SQL, False),
    (request(search.search_landed_markets, search.LANDED_REQUEST), search.SEARCH_LANDED_MARKETS_SQL, False),
    (request(search.search_trades, search.TRADE_REQUEST), search.SEARCH_TRADES_SQL, False),
    (request(search.search_events, search.EVENT_REQUEST), search.SEARCH_EVENTS_SQL, False),
    (request(search.events_with_markets, search.EVENT_REQUEST), search.EVENTS_WITH_MARKETS_SQL, False),
    (request(search.search_series, search.SERIES_REQUEST), search.SEARCH_SERIES_SQL, False),
    (request(search.series_with_volume, search.SERIES_REQUEST), search.SERIES_WITH_VOLUME_SQL, False),
    (search.lookup_markets, search.LOOKUP_MARKETS_SQL, False),
    (search.lookup_events, search.LOOKUP_EVENTS_SQL, False),
    (search.lookup_series, search.LOOKUP_SERIES_SQL, False),
    (search.page_markets_after, search.PAGE_MARKETS_AFTER_SQL, True),
    (search.page_trades_after, search.PAGE_TRADES_AFTER_SQL, True),
    (sync.parse_market_pages, sync.PARSE_MARKET_PAGES_SQL, False),
    (sync.normalize_markets, sync.NORMALIZE_MARKETS_SQL, False),
    (sync.settled_markets, sync.SETTLED_MARKETS_SQL, False),
    (sync.sync_lower_bound, sync.SYNC_LOWER_BOUND_SQL, False),
    (sync.upsert_markets, sync.UPSERT_MARKETS_SQL, False),
    (sync.sync_markets, sync.SYNC_MARKETS_SQL, False),
    (sync.market_status_summary, sync.MARKET_STATUS_SUMMARY_SQL, True),
    (sync.fill_market_series_category, sync.FILL_MARKET_SERIES_CATEGORY_SQL, False),
    (sync.pending_markets, sync.PENDING_MARKETS_SQL, True),
    (sync.plan_candle_backfill, sync.PLAN_CANDLE_BACKFILL_SQL, False),
    (sync.flatten_candle_responses, sync.FLATTEN_CANDLE_RESPONSES_SQL, False),
    (sync.candle_request_overflow, sync.CANDLE_REQUEST_OVERFLOW_SQL, False),
    (sync.check_candle_constraints, sync.CHECK_CANDLE_CONSTRAINTS_SQL, False),
    (sync.check_market_constraints, sync.CHECK_MARKET_CONSTRAINTS_SQL, False),
    (sync.insert_new_candles, sync.INSERT_NEW_CANDLES_SQL, False),
    (sync.mark_synced, sync.MARK_SYNCED_SQL, False),
    (sync.candle_sync_summary, sync.CANDLE_SYNC_SUMMARY_SQL, False),
    (sync.sync_candles, sync.SYNC_CANDLES_SQL, False),
    (streams.compact_update_log, streams.COMPACT_UPDATE_LOG_SQL, False),
    (streams.trade_bars_stream, streams.TRADE_BARS_STREAM_SQL, False),
    (streams.sync_candles_stream, streams.SYNC_CANDLES_STREAM_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql,ordered", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_plan_matches_sql(spark, folder, plan, sql, ordered):
    root = os.path.join(data_root(), folder)
    assert_same(plan(spark, root), sql, root, ordered=ordered)
