"""SQL fragments shared by the SQL statements of the plans' results (DuckDB dialect)."""

from __future__ import annotations

from eventcast.schemas import HORIZONS

HORIZONS_VALUES = ", ".join(
    f"('{name}', {minutes}, {period}, {i})" for i, (name, minutes, period) in enumerate(HORIZONS)
)


def probes_cte(where: str = "m.candles_synced_at IS NOT NULL") -> str:
    """Eligible markets crossed with the horizons, one row per probe."""
    extra = f" AND {where}" if where else ""
    return f"""
horizons(interval, minutes, period, h) AS (VALUES {HORIZONS_VALUES}),
probes AS (
  SELECT m.ticker, m.volume, m.open_interest, m.event_ticker,
         CASE WHEN m.result = 'yes' THEN 1 ELSE 0 END AS outcome,
         h.interval, h.minutes, h.period, h.h,
         m.close_time - to_minutes(h.minutes) AS cutoff
  FROM markets m, horizons h
  WHERE m.result IS NOT NULL AND m.close_time IS NOT NULL{extra}
)"""


PROBES_CTE = probes_cte()


def latest_pairs_cte(where: str = "m.candles_synced_at IS NOT NULL") -> str:
    """Pairs as the flagship report counts them: the latest candle of any period wins."""
    return probes_cte(where) + """,
ranked AS (
  SELECT p.*, c.period_interval, c.price_close, c.end_period_ts AS candle_end,
         row_number() OVER (PARTITION BY p.ticker, p.h
                            ORDER BY c.end_period_ts DESC,
                                     (c.period_interval = p.period) DESC) AS rn
  FROM probes p JOIN candlesticks c
    ON c.ticker = p.ticker AND c.end_period_ts <= p.cutoff
),
pairs AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND period_interval = period AND price_close IS NOT NULL
)"""


LATEST_PAIRS_CTE = latest_pairs_cte()

# Pairs matched to the latest priced candle of the horizon's own period.
USABLE_PAIRS_CTE = PROBES_CTE + """,
ranked AS (
  SELECT p.*, c.period_interval, c.price_close, c.end_period_ts AS candle_end,
         row_number() OVER (PARTITION BY p.ticker, p.h ORDER BY c.end_period_ts DESC) AS rn
  FROM probes p JOIN candlesticks c
    ON c.ticker = p.ticker AND c.end_period_ts <= p.cutoff
   AND c.period_interval = p.period AND c.price_close IS NOT NULL
),
pairs AS (SELECT * FROM ranked WHERE rn = 1)"""


def brier_select(group: str = "", source: str = "pairs", order: str = "") -> str:
    """Brier score per horizon (and optional extra group columns) over ``source``."""
    g = f"{group}, " if group else ""
    o = order or g
    return f"""
SELECT {g}interval,
       CAST(sum(CAST((price_close - 100 * outcome) AS BIGINT) * (price_close - 100 * outcome)) AS DOUBLE)
         / (10000.0 * count(*)) AS brier_score,
       count(*) AS n_markets
FROM {source}
GROUP BY {g}interval, h
ORDER BY {o}h"""


# Market objects of parseable listing pages: raw text, typed, and accepted.
LANDED_OBJECTS_CTE = """
pages_ok AS (
  SELECT page_id, run_id, page_no, fetched_at, body::JSON AS j
  FROM market_pages WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
objs AS (
  SELECT p.page_id, p.run_id, p.page_no, p.fetched_at, CAST(u.pos - 1 AS INTEGER) AS position, u.m
  FROM pages_ok p,
       LATERAL (SELECT unnest(CAST(p.j->'markets' AS JSON[])) AS m,
                       generate_subscripts(CAST(p.j->'markets' AS JSON[]), 1) AS pos) u
),
raw AS (
  SELECT page_id, run_id, page_no, fetched_at, position,
         m->>'ticker' AS ticker, m->>'event_ticker' AS event_ticker,
         m->>'market_type' AS market_type, m->>'status' AS status, m->>'result' AS result,
         m->>'created_time' AS created_time, m->>'updated_time' AS updated_time,
         m->>'open_time' AS open_time, m->>'close_time' AS close_time,
         m->>'latest_expiration_time' AS latest_expiration_time,
         m->>'settlement_ts' AS settlement_ts,
         TRY_CAST(m->>'volume' AS BIGINT) AS volume, m->>'volume_fp' AS volume_fp,
         TRY_CAST(m->>'open_interest' AS BIGINT) AS open_interest,
         m->>'open_interest_fp' AS open_interest_fp,
         TRY_CAST(m->>'is_mve' AS BOOLEAN) AS is_mve
  FROM objs
),
typed AS (
  SELECT page_id, run_id, page_no, fetched_at, position, ticker, event_ticker, market_type,
         TRY_CAST(NULLIF(created_time, '') AS TIMESTAMPTZ) AS created_time,
         TRY_CAST(NULLIF(updated_time, '') AS TIMESTAMPTZ) AS updated_time,
         TRY_CAST(NULLIF(open_time, '') AS TIMESTAMPTZ) AS open_time,
         TRY_CAST(NULLIF(close_time, '') AS TIMESTAMPTZ) AS close_time,
         TRY_CAST(NULLIF(latest_expiration_time, '') AS TIMESTAMPTZ) AS latest_expiration_time,
         status, volume, volume_fp, result, open_interest, open_interest_fp,
         TRY_CAST(NULLIF(settlement_ts, '') AS TIMESTAMPTZ) AS settlement_ts, is_mve
  FROM raw
),
accepted AS (
  SELECT * FROM typed
  WHERE ticker IS NOT NULL AND event_ticker IS NOT NULL AND market_type IS NOT NULL
    AND created_time IS NOT NULL AND open_time IS NOT NULL AND status IS NOT NULL
    AND volume IS NOT NULL AND volume_fp IS NOT NULL AND open_interest IS NOT NULL
    AND open_interest_fp IS NOT NULL
)"""



def newest_cte(source: str = "accepted") -> str:
    """The newest version of every ticker among ``source`` rows."""
    return f"""
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_time DESC NULLS LAST,
                                 fetched_at DESC, page_no DESC, position DESC, page_id DESC) AS rn
    FROM {source}) WHERE rn = 1
)"""


NEWEST_LANDED_CTE = newest_cte()

# The stored markets after merging ``newest``: landed fields replaced, kept ones kept.
MERGED_MARKETS_SELECT = """
SELECT * FROM markets WHERE ticker NOT IN (SELECT ticker FROM newest)
UNION ALL
SELECT n.ticker, n.event_ticker, n.market_type, n.created_time, n.updated_time, n.open_time,
       n.close_time, n.latest_expiration_time, n.status, n.volume, n.volume_fp, n.result,
       n.open_interest, n.open_interest_fp, n.settlement_ts,
       m.series_ticker, m.category, m.candles_synced_at
FROM newest n LEFT JOIN markets m USING (ticker)"""

# The lower settlement bound of a market sync run now.
SYNC_BOUND_SELECT = """
SELECT coalesce(max(updated) - INTERVAL 6 HOUR, now() - INTERVAL 48 HOUR) AS bound,
       max(updated) IS NULL AS first_run
FROM sync_state WHERE key = 'markets_last_sync' AND updated IS NOT NULL"""

# Landed objects the sync accepts, on the raw (text) columns.
SETTLED_WHERE = """status IN ('settled', 'finalized') AND NOT coalesce(is_mve, false)
  AND volume IS DISTINCT FROM 0
  AND TRY_CAST(NULLIF(settlement_ts, '') AS TIMESTAMPTZ) >= (SELECT bound FROM bound)"""

# Bars of successful, parseable candle responses.
FLAT_BARS_CTE = """
ok AS (
  SELECT response_id, requested_at, period_interval, market_tickers, body::JSON AS j
  FROM candle_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
mkts AS (SELECT response_id, period_interval, market_tickers,
                unnest(CAST(j->'markets' AS JSON[])) AS m FROM ok),
cds AS (SELECT response_id, period_interval, market_tickers, m->>'market_ticker' AS ticker,
               unnest(CAST(m->'candlesticks' AS JSON[])) AS c FROM mkts),
flat AS (
  SELECT response_id, ticker, period_interval,
         make_timestamp(CAST(c->>'end_period_ts' AS BIGINT) * 1000000) AS end_period_ts,
         CAST(c->'price'->>'open' AS INTEGER) AS price_open,
         CAST(c->'price'->>'high' AS INTEGER) AS price_high,
         CAST(c->'price'->>'low' AS INTEGER) AS price_low,
         CAST(c->'price'->>'close' AS INTEGER) AS price_close,
         CAST(c->>'volume' AS BIGINT) AS volume,
         CAST(c->>'open_interest' AS BIGINT) AS open_interest,
         market_tickers
  FROM cds
),
flagged AS (
  SELECT f.*, NOT EXISTS (SELECT 1 FROM markets m WHERE m.ticker = f.ticker) AS orphan,
         (end_period_ts IS NULL OR volume IS NULL OR open_interest IS NULL) AS null_required
  FROM flat f
),
valid AS (SELECT * FROM flagged WHERE NOT orphan AND NOT null_required),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT ticker, period_interval, end_period_ts, price_open, price_high, price_low, price_close,
           volume, open_interest,
           row_number() OVER (PARTITION BY ticker, period_interval, end_period_ts
                              ORDER BY price_close DESC NULLS LAST, price_open DESC NULLS LAST,
                                       price_high DESC NULLS LAST, price_low DESC NULLS LAST,
                                       volume DESC NULLS LAST, open_interest DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
),
new_bars AS (
  SELECT b.* FROM best b
  WHERE NOT EXISTS (SELECT 1 FROM candlesticks s WHERE s.ticker = b.ticker
                    AND s.period_interval = b.period_interval AND s.end_period_ts = b.end_period_ts)
),
complete AS (
  SELECT DISTINCT unnest(CASE WHEN market_tickers = '' THEN [] ELSE string_split(market_tickers, ',') END) AS ticker
  FROM (SELECT market_tickers FROM ok WHERE period_interval IN (1, 60, 1440)
        GROUP BY market_tickers HAVING count(DISTINCT period_interval) = 3)
)"""

MARKET_COLUMNS_SQL = """ticker, event_ticker, market_type, created_time, updated_time, open_time,
       close_time, latest_expiration_time, status, volume, volume_fp, result, open_interest,
       open_interest_fp, settlement_ts, series_ticker, category"""


# One whole row per trade_id: the earliest landed copy, ties by its values (NULLs first).
DISTINCT_TRADES_CTE = """
trades1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trade_id, ticker, ts, price, quantity, taker_side, landed_at,
           row_number() OVER (PARTITION BY trade_id
                              ORDER BY landed_at NULLS FIRST, ticker NULLS FIRST, ts NULLS FIRST,
                                       price NULLS FIRST, quantity NULLS FIRST,
                                       taker_side NULLS FIRST) AS rn
    FROM trades) WHERE rn = 1
)"""
