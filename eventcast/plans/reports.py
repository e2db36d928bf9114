"""Forecast-accuracy reports: Brier scores at 11 horizons before close, and per-market forecasts.

The flagship question is "how accurate were market prices from 15 minutes to two
weeks before close?". Each report reads the stored ``markets`` and
``candlesticks`` tables and returns a small DataFrame; only the result rows ever
reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventcast.operators import calibration as cal
from eventcast.operators import coherence as co
from eventcast.operators import forecasts as fc
from eventcast.operators import liquidity as lq
from eventcast.operators import orderbook as ob
from eventcast.operators import quotes as qt
from eventcast.operators import slices as sl
from eventcast.operators import trades as tr
from eventcast.plans.sqlparts import (DISTINCT_TRADES_CTE, LATEST_PAIRS_CTE, USABLE_PAIRS_CTE,
                                      brier_select, latest_pairs_cte, probes_cte)
from eventcast.sources.tables import Tables


def brier_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score per horizon, each market matched to its latest candle of any period."""
    t = Tables(spark, tables_dir)
    return fc.brier_by_horizon(t.markets, t.candlesticks, "latest")


def brier_by_horizon_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score per horizon from the latest priced candle of the horizon's own period."""
    t = Tables(spark, tables_dir)
    return fc.brier_by_horizon(t.markets, t.candlesticks, "usable")


def forecasts_at_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-market forecast pairs behind :func:`brier_by_horizon`."""
    t = Tables(spark, tables_dir)
    return fc.forecasts_at_horizons(t.markets, t.candlesticks, "latest")


def forecasts_at_horizons_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-market forecast pairs behind :func:`brier_by_horizon_usable`."""
    t = Tables(spark, tables_dir)
    return fc.forecasts_at_horizons(t.markets, t.candlesticks, "usable")


BRIER_BY_HORIZON_SQL = "WITH " + LATEST_PAIRS_CTE + brier_select()

BRIER_BY_HORIZON_USABLE_SQL = "WITH " + USABLE_PAIRS_CTE + brier_select()

_FORECAST_COLUMNS = """
SELECT interval, ticker, price_close / 100.0 AS forecast, outcome, volume, open_interest,
       candle_end, CAST(floor(epoch_us(cutoff - candle_end) / 60000000) AS BIGINT) AS age_minutes
FROM pairs"""

FORECASTS_AT_HORIZONS_SQL = "WITH " + LATEST_PAIRS_CTE + _FORECAST_COLUMNS

FORECASTS_AT_HORIZONS_USABLE_SQL = "WITH " + USABLE_PAIRS_CTE + _FORECAST_COLUMNS


# --- slices ---------------------------------------------------------------------------

MIN_VOLUME = 1000          # contracts traded; roughly the median market
MIN_OPEN_INTEREST = 300    # contracts open; roughly the median market
VOLUME_BUCKETS = 4         # volume quartiles


def brier_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score per category of the market's event series and per horizon."""
    t = Tables(spark, tables_dir)
    return sl.brier_by_category(t.markets, t.candlesticks, t.market_events, t.series)


def brier_by_volume_threshold(spark: SparkSession, tables_dir: str,
                              min_volume: int = MIN_VOLUME) -> DataFrame:
    """Brier score per horizon over markets with at least ``min_volume`` traded."""
    t = Tables(spark, tables_dir)
    return sl.brier_by_threshold(t.markets, t.candlesticks, "volume", min_volume)


def brier_by_open_interest_threshold(spark: SparkSession, tables_dir: str,
                                     min_open_interest: int = MIN_OPEN_INTEREST) -> DataFrame:
    """Brier score per horizon over markets with at least ``min_open_interest`` open."""
    t = Tables(spark, tables_dir)
    return sl.brier_by_threshold(t.markets, t.candlesticks, "open_interest", min_open_interest)


def brier_by_volume_bucket(spark: SparkSession, tables_dir: str, k: int = VOLUME_BUCKETS) -> DataFrame:
    """Brier score per horizon and exact volume-rank bucket."""
    t = Tables(spark, tables_dir)
    return sl.brier_by_volume_bucket(t.markets, t.candlesticks, k)


def brier_by_volume_bucket_approx(spark: SparkSession, tables_dir: str,
                                  k: int = VOLUME_BUCKETS) -> DataFrame:
    """Brier score per horizon and volume bucket cut at approximate quantiles."""
    t = Tables(spark, tables_dir)
    return sl.brier_by_volume_bucket_approx(t.markets, t.candlesticks, k)


def calibration_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reliability table per horizon and price decile."""
    t = Tables(spark, tables_dir)
    return sl.calibration_by_horizon(t.markets, t.candlesticks)


def isotonic_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isotonic recalibration of forecasts per horizon."""
    t = Tables(spark, tables_dir)
    return cal.isotonic_calibration(t.markets, t.candlesticks)


def logistic_recalibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-parameter logistic recalibration per horizon."""
    t = Tables(spark, tables_dir)
    return cal.logistic_recalibration(t.markets, t.candlesticks)


def brier_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score per horizon from the last traded price before the cutoff."""
    t = Tables(spark, tables_dir)
    return tr.brier_from_trades(t.markets, t.trades)


_CATEGORY_CTE = """,
links AS (SELECT DISTINCT event_ticker, series_ticker FROM market_events),
cats AS (SELECT l.event_ticker, s.category FROM links l LEFT JOIN series s USING (series_ticker)),
cat_pairs AS (SELECT p.*, c.category FROM pairs p LEFT JOIN cats c USING (event_ticker))"""

BRIER_BY_CATEGORY_SQL = ("WITH " + LATEST_PAIRS_CTE + _CATEGORY_CTE
                         + brier_select("category", "cat_pairs", "category NULLS LAST, "))

BRIER_BY_VOLUME_THRESHOLD_SQL = (
    "WITH " + latest_pairs_cte(f"m.candles_synced_at IS NOT NULL AND m.volume >= {MIN_VOLUME}")
    + brier_select())

BRIER_BY_OPEN_INTEREST_THRESHOLD_SQL = (
    "WITH " + latest_pairs_cte(
        f"m.candles_synced_at IS NOT NULL AND m.open_interest >= {MIN_OPEN_INTEREST}")
    + brier_select())

BRIER_BY_VOLUME_BUCKET_SQL = "WITH " + LATEST_PAIRS_CTE + f""",
elig AS (
  SELECT ticker, volume, row_number() OVER (ORDER BY volume NULLS FIRST, ticker) AS r,
         count(*) OVER () AS n
  FROM markets
  WHERE result IS NOT NULL AND close_time IS NOT NULL AND candles_synced_at IS NOT NULL
),
buckets AS (SELECT ticker, volume, CAST(floor((r - 1) * {VOLUME_BUCKETS} / n) AS INTEGER) + 1 AS bucket
            FROM elig),
ranges AS (SELECT bucket, min(volume) AS min_volume, max(volume) AS max_volume
           FROM buckets GROUP BY bucket),
bucket_pairs AS (SELECT p.*, b.bucket FROM pairs p JOIN buckets b USING (ticker)),
scores AS ({brier_select("bucket", "bucket_pairs")})
SELECT s.bucket, s.interval, s.brier_score, s.n_markets, r.min_volume, r.max_volume
FROM scores s JOIN ranges r USING (bucket)
ORDER BY s.bucket, (SELECT h FROM horizons WHERE horizons.interval = s.interval)"""

CALIBRATION_BY_HORIZON_SQL = "WITH " + LATEST_PAIRS_CTE + """
SELECT interval, CAST(least(greatest(floor(price_close / 10), 0), 9) AS INTEGER) AS bucket,
       count(*) AS n_markets,
       sum(price_close) / (100.0 * count(*)) AS mean_forecast,
       avg(outcome) AS yes_rate
FROM pairs
GROUP BY interval, h, 2
ORDER BY h, 2"""

BRIER_FROM_TRADES_SQL = "WITH " + probes_cte("") + "," + DISTINCT_TRADES_CTE + """,
ranked AS (
  SELECT p.*, t.price AS price_close,
         row_number() OVER (PARTITION BY p.ticker, p.h ORDER BY t.ts DESC, t.trade_id DESC) AS rn
  FROM probes p JOIN trades1 t
    ON t.ticker = p.ticker AND t.ts <= p.cutoff AND t.price IS NOT NULL
),
pairs AS (SELECT * FROM ranked WHERE rn = 1)""" + brier_select()


def brier_by_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score per horizon and quoted-spread bucket from the ticker channel."""
    t = Tables(spark, tables_dir)
    return lq.brier_by_liquidity(t.markets, t.candlesticks, t.ticker_messages)


def event_price_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether prices of an event's exclusive markets sum to one, per horizon."""
    t = Tables(spark, tables_dir)
    return co.event_price_coherence(t.markets, t.candlesticks, t.market_events)


def horizon_accuracy_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much forecasts of the same markets improve between any two horizons."""
    t = Tables(spark, tables_dir)
    return co.horizon_accuracy_gain(t.markets, t.candlesticks)


def taker_profit_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What takers earned at each price they paid."""
    t = Tables(spark, tables_dir)
    return co.taker_profit_by_price(t.trades, t.markets)


def orderbook_snapshot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-book features at each horizon before close, beside the outcome."""
    t = Tables(spark, tables_dir)
    return ob.orderbook_snapshot_features(t.markets, t.orderbook_snapshots)


def orderbook_outcome_test(spark: SparkSession, tables_dir: str, split: dt.datetime = ob.SPLIT) -> DataFrame:
    """Whether order books foretell outcomes better than prices, tested on later markets."""
    t = Tables(spark, tables_dir)
    return ob.orderbook_outcome_test(t.markets, ob.orderbook_snapshot_features(t.markets, t.orderbook_snapshots), split)


def exclusive_event_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the bids on exclusive markets of an event added up to more than the payout."""
    t = Tables(spark, tables_dir)
    return qt.exclusive_event_arbitrage(t.markets, t.market_events, t.orderbook_snapshots)


def trading_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What takers paid over the mid price in each market, and who got it."""
    t = Tables(spark, tables_dir)
    return qt.trading_costs(t.trades, t.orderbook_snapshots)


EVENT_PRICE_COHERENCE_SQL = "WITH " + USABLE_PAIRS_CTE + """,
sizes AS (
  SELECT event_ticker, count(*) AS size FROM markets
  WHERE event_ticker IN (SELECT event_ticker FROM market_events WHERE mutually_exclusive)
  GROUP BY event_ticker HAVING count(*) >= 2
),
sums AS (SELECT event_ticker, interval, count(*) AS n, sum(price_close) / 100.0 AS s FROM pairs GROUP BY ALL),
coherent AS (SELECT event_ticker, interval, s FROM sums JOIN sizes USING (event_ticker) WHERE n = size AND s > 0)
SELECT interval, count(DISTINCT event_ticker) AS n_events, count(*) AS n_markets,
       sum(price_close / 100.0) / count(DISTINCT event_ticker) AS mean_price_sum,
       avg((price_close / 100.0 - outcome) ** 2) AS brier_raw,
       avg((price_close / 100.0 / s - outcome) ** 2) AS brier_rescaled
FROM pairs JOIN coherent USING (event_ticker, interval)
GROUP BY interval, h ORDER BY h"""

HORIZON_ACCURACY_GAIN_SQL = "WITH " + USABLE_PAIRS_CTE + """,
errors AS (SELECT ticker, event_ticker, interval, h, (price_close / 100.0 - outcome) ** 2 AS e FROM pairs),
compared AS (
  SELECT f.event_ticker, f.h AS i, n.h AS j, f.interval AS far, n.interval AS near, f.e AS fe, n.e AS ne
  FROM errors f JOIN errors n ON f.ticker = n.ticker AND f.h > n.h
),
gains AS (SELECT i, j, far, near, count(*) AS n_markets, count(DISTINCT event_ticker) AS n_events,
                 avg(fe) AS brier_far, avg(ne) AS brier_near, avg(fe) - avg(ne) AS gain
          FROM compared GROUP BY ALL),
moves AS (SELECT i, j, event_ticker, sum(fe - ne - gain) AS d FROM compared JOIN gains USING (i, j) GROUP BY ALL)
SELECT far, near, n_markets, n_events, brier_far, brier_near, gain,
       CASE WHEN n_events > 1 THEN sqrt((SELECT sum(d * d) FROM moves m WHERE m.i = g.i AND m.j = g.j)) / n_markets END
         AS std_error
FROM gains g ORDER BY i, j"""

TAKER_PROFIT_BY_PRICE_SQL = "WITH " + DISTINCT_TRADES_CTE + """,
taken AS (
  SELECT taker_side, CAST(CASE WHEN taker_side = 'yes' THEN price ELSE 100 - price END AS INTEGER) AS price_paid,
         quantity, CASE WHEN taker_side = result THEN 100 ELSE 0 END AS payment
  FROM trades1 JOIN markets USING (ticker)
  WHERE price IS NOT NULL AND taker_side IN ('yes', 'no') AND result IN ('yes', 'no')
)
SELECT taker_side, price_paid, count(*) AS n_trades, sum(quantity) AS contracts,
       sum(quantity * (payment - price_paid)) AS profit_cents,
       sum(quantity * (payment - price_paid)) / nullif(sum(quantity) * price_paid, 0) AS return_rate
FROM taken GROUP BY taker_side, price_paid"""

ORDERBOOK_SNAPSHOT_FEATURES_SQL = "WITH " + probes_cte("") + """,
bids AS (SELECT DISTINCT market_ticker AS ticker, ts, side, price, quantity FROM orderbook_snapshots
         WHERE side IN ('yes', 'no') AND quantity > 0),
books AS (
  SELECT ticker, ts, max(price) FILTER (side = 'yes') AS yes_bid,
         CAST(100 - max(price) FILTER (side = 'no') AS INTEGER) AS yes_ask,
         coalesce(sum(quantity) FILTER (side = 'yes'), 0) AS yes_depth,
         coalesce(sum(quantity) FILTER (side = 'no'), 0) AS no_depth
  FROM bids GROUP BY ticker, ts
),
latest AS (SELECT p.ticker, p.interval, p.outcome, max(b.ts) AS ts
           FROM probes p JOIN books b ON b.ticker = p.ticker AND b.ts <= p.cutoff GROUP BY ALL)
SELECT interval, ticker, ts AS snapshot_ts, yes_bid, yes_ask, yes_ask - yes_bid AS spread,
       (yes_bid + yes_ask) / 200.0 AS mid, yes_depth, no_depth,
       (yes_depth - no_depth) / (yes_depth + no_depth) AS imbalance, outcome
FROM latest JOIN books USING (ticker, ts)"""

EXCLUSIVE_EVENT_ARBITRAGE_SQL = """
WITH bids AS (
  SELECT market_ticker AS ticker, ts, coalesce(max(price) FILTER (side = 'yes'), 0) AS bid
  FROM orderbook_snapshots WHERE side IN ('yes', 'no') AND quantity > 0 GROUP BY ALL
),
members AS (
  SELECT ticker, event_ticker, close_time FROM markets WHERE close_time IS NOT NULL
    AND event_ticker IN (SELECT event_ticker FROM market_events WHERE mutually_exclusive)
),
moments AS (
  SELECT event_ticker, ts FROM bids JOIN members USING (ticker)
  UNION SELECT event_ticker, close_time FROM members
),
asked AS (SELECT event_ticker, ts, ticker, ts < close_time AS is_open FROM moments JOIN members USING (event_ticker)),
sums AS (
  SELECT a.event_ticker, a.ts, sum(CASE WHEN a.is_open THEN coalesce(b.bid, 0) ELSE 0 END) AS total
  FROM asked a ASOF LEFT JOIN bids b ON a.ticker = b.ticker AND a.ts >= b.ts GROUP BY ALL
),
marked AS (SELECT *, total > 100 AS above, coalesce(lag(total) OVER (PARTITION BY event_ticker ORDER BY ts) > 100, false) AS was
           FROM sums),
numbered AS (
  SELECT *, count(*) FILTER (above AND NOT was) OVER (PARTITION BY event_ticker ORDER BY ts) AS stretch
  FROM marked WHERE above OR was
)
SELECT event_ticker, min(ts) AS start_ts, min(ts) FILTER (NOT above) AS end_ts, CAST(max(total) AS BIGINT) AS peak_sum
FROM numbered GROUP BY event_ticker, stretch"""

TRADING_COSTS_SQL = "WITH " + DISTINCT_TRADES_CTE + """,
mids AS (
  SELECT market_ticker AS ticker, ts,
         (max(price) FILTER (side = 'yes') + 100 - max(price) FILTER (side = 'no')) / 2.0 AS mid
  FROM orderbook_snapshots WHERE quantity > 0 GROUP BY ALL HAVING mid IS NOT NULL
),
used AS (SELECT *, CASE taker_side WHEN 'yes' THEN 1 ELSE -1 END AS sign FROM trades1
         WHERE price IS NOT NULL AND quantity > 0 AND taker_side IN ('yes', 'no'))
SELECT t.ticker, count(*) AS n_trades, sum(quantity) AS contracts,
       sum(quantity * sign * (price - b.mid)) / sum(quantity) AS paid,
       sum(quantity * sign * (a.mid - b.mid)) / sum(quantity) AS impact,
       sum(quantity * sign * (price - a.mid)) / sum(quantity) AS kept
FROM used t ASOF JOIN mids b ON t.ticker = b.ticker AND t.ts > b.ts
            ASOF JOIN mids a ON t.ticker = a.ticker AND t.ts < a.ts
GROUP BY t.ticker"""
