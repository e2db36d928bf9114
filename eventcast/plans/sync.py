"""Market and candle sync jobs over landed pages and responses.

``sync_markets`` and ``sync_candles`` are the two writing jobs. Each run writes
into a fresh folder under the shared checkpoint folder:

* ``quarantine/<kind>.parquet``: rows that were set aside, with the reason;
* the next table snapshots (``markets.parquet``, appended ``candlesticks``);
* ``sync_state.parquet`` last, so a crash leaves the previous watermark.

The other functions expose each step on its own (parse, normalize, select,
bound, check, plan) and return lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventcast.functions.times import latest_instant, parse_instant
from eventcast.operators import candle_load as cl
from eventcast.operators import markets as mk
from eventcast.operators.search import fill_series_and_category
from eventcast.plans.sqlparts import (FLAT_BARS_CTE, LANDED_OBJECTS_CTE, MARKET_COLUMNS_SQL,
                                      MERGED_MARKETS_SELECT, SETTLED_WHERE, SYNC_BOUND_SELECT,
                                      newest_cte)
from eventcast.schemas import CANDLE_COLUMNS, MARKET_COLUMNS
from eventcast.session import new_run_dir
from eventcast.sources import candle_responses as cr
from eventcast.sources import market_pages as mp
from eventcast.sources.tables import Tables, append_rows, write_snapshot


def _latest(df: DataFrame, col: str):
    """The greatest ``col`` of ``df`` as a scalar subquery (evaluated once)."""
    return df.agg(F.max(col).alias("v")).select("v").scalar()


# --- market listing pages -------------------------------------------------------------


def parse_market_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market objects of parseable pages; unparseable pages are written to quarantine."""
    pages = Tables(spark, tables_dir).market_pages
    run = new_run_dir(spark, "parse_market_pages")
    write_snapshot(mp.page_quarantine(pages), f"{run}/quarantine/pages.parquet")
    return mp.parse_market_pages(pages)


def normalize_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed market objects; rejected objects are written to quarantine with the field."""
    objects = mp.parse_market_pages(Tables(spark, tables_dir).market_pages)
    run = new_run_dir(spark, "normalize_markets")
    write_snapshot(mp.rejected_markets(objects), f"{run}/quarantine/objects.parquet")
    return mp.normalize_markets(objects).select(
        "page_id", "position", *MARKET_COLUMNS[:15], "is_mve")


def settled_markets(spark: SparkSession, tables_dir: str, bound: dt.datetime | None = None,
                    now: dt.datetime | None = None) -> DataFrame:
    """Landed objects the sync accepts. ``bound`` defaults to the lower bound from the
    stored watermark (see :func:`sync_lower_bound`)."""
    t = Tables(spark, tables_dir)
    objects = mp.parse_market_pages(t.market_pages)
    if bound is not None:
        return mk.settled_markets(objects, bound)
    return mk.settled_since_watermark(objects, t.sync_state,
                                      now if now is not None else F.current_timestamp())


def sync_lower_bound(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The sync's lower settlement bound from the stored watermark."""
    return mk.sync_lower_bound(Tables(spark, tables_dir).sync_state,
                               now if now is not None else F.current_timestamp())


def upsert_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every accepted landed object into the stored markets; writes the snapshot."""
    t = Tables(spark, tables_dir)
    incoming = mp.normalize_markets(mp.parse_market_pages(t.market_pages))
    run = new_run_dir(spark, "upsert_markets")
    write_snapshot(mk.upsert_markets(t.markets, incoming), f"{run}/markets.parquet")
    return Tables(spark, run).markets


def market_candidates(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid objects that a sync accepts if they settled late enough, and those with a bad field."""
    objects = mp.parse_market_pages(pages).where(mk.wanted_filter())
    rejected = mp.rejected_markets(objects.where(parse_instant("settlement_ts").isNotNull()))
    return mp.normalize_markets(objects).where(F.col("settlement_ts").isNotNull()), rejected


def run_market_sync(spark: SparkSession, stored: DataFrame, pages: DataFrame,
                    sync_state: DataFrame, now, run_dir: str) -> dict:
    """One market sync over ``pages``: quarantine, select, validate, upsert, then state.

    Pages are parsed once: the typed objects are written and counted in the same pass. Returns the
    paths written and ``n_incoming``. With no incoming rows the stored markets and watermark stay
    as they are.
    """
    write_snapshot(mp.page_quarantine(pages), f"{run_dir}/quarantine/pages.parquet")
    typed = mp.typed_market_objects(mk.settled_since_watermark(mp.parse_market_pages(pages), sync_state, now))
    valid, counts = F.col("failed_field").isNull(), Observation()
    write_snapshot(typed.observe(counts, F.count_if(valid).alias("n")), f"{run_dir}/objects.parquet")
    typed = spark.read.parquet(f"{run_dir}/objects.parquet")
    write_snapshot(typed.where(~valid).select("page_id", "position", "ticker", "failed_field"),
                   f"{run_dir}/quarantine/objects.parquet")
    n_incoming = counts.get["n"]
    out = {"n_incoming": n_incoming, "markets": None, "sync_state": None}
    if n_incoming == 0:
        return out
    out["markets"] = write_snapshot(mk.upsert_markets(stored, typed.where(valid)), f"{run_dir}/markets.parquet")
    out["sync_state"] = write_snapshot(mk.next_sync_state(sync_state, n_incoming, now),
                                       f"{run_dir}/sync_state.parquet")
    out["status_summary"] = write_snapshot(
        mk.market_status_summary(Tables(spark, run_dir).markets).coalesce(1),
        f"{run_dir}/status_summary.parquet")
    return out


def sync_markets(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Incremental market sync; returns the next markets table.

    ``now`` defaults to the latest ``fetched_at`` of the landed pages: the
    watermark then records when the data was fetched, so a late load leaves no gap.
    """
    t = Tables(spark, tables_dir)
    pages = t.market_pages
    if now is None:
        now = latest_instant(pages, "fetched_at")
    if now is None:
        return t.markets
    run = new_run_dir(spark, "sync_markets")
    out = run_market_sync(spark, t.markets, pages, t.sync_state, now, run)
    return Tables(spark, run).markets if out["markets"] else t.markets


def market_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored market count per status, largest first."""
    return mk.market_status_summary(Tables(spark, tables_dir).markets)


def fill_market_series_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill ``series_ticker`` and ``category`` from the event listing; writes the snapshot."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "fill_market_series_category")
    write_snapshot(fill_series_and_category(t.markets, t.market_events, t.series),
                   f"{run}/markets.parquet")
    return Tables(spark, run).markets


# --- candle backfill and load ----------------------------------------------------------


def pending_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalized markets awaiting candles, newest close first."""
    return cl.pending_markets(Tables(spark, tables_dir).markets)


def plan_candle_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request manifest for the backfill; writes it and the quarantined markets."""
    markets = Tables(spark, tables_dir).markets
    run = new_run_dir(spark, "plan_candle_backfill")
    write_snapshot(cl.backfill_quarantine(markets), f"{run}/quarantine/markets.parquet")
    write_snapshot(cl.plan_candle_backfill(markets), f"{run}/manifest.parquet")
    return spark.read.parquet(f"{run}/manifest.parquet")


def flatten_candle_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of successful responses; failed and unparseable ones go to quarantine."""
    responses = Tables(spark, tables_dir).candle_responses
    run = new_run_dir(spark, "flatten_candle_responses")
    write_snapshot(cr.response_quarantine(responses), f"{run}/quarantine/responses.parquet")
    return cr.flatten_candle_responses(responses).select(*cr.FLAT_COLUMNS)


def candle_request_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful candle requests against the exchange's ticker and candle caps."""
    return cr.candle_request_overflow(Tables(spark, tables_dir).candle_responses)


def check_candle_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of incoming bars; bad bars are written apart from valid ones."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "check_candle_constraints")
    write_snapshot(cl.bad_bars(t.candle_responses, t.markets), f"{run}/quarantine/bars.parquet")
    bars = cr.flatten_candle_responses(t.candle_responses)
    return cl.check_candle_constraints(bars, t.markets)


def check_market_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the stored markets table."""
    return cl.check_market_constraints(Tables(spark, tables_dir).markets)


def insert_new_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append landed bars whose key is not stored; returns exactly the appended rows."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "insert_new_candles")
    valid = cl.valid_bars(t.candle_responses, t.markets)
    new = cl.insert_new_candles(t.candlesticks, valid)
    append_rows(new, f"{run}/candlesticks.parquet")
    appended = spark.read.schema(t.candlesticks.schema).parquet(f"{run}/candlesticks.parquet")
    report = spark.range(1).select(
        valid.agg(F.count(F.lit(1))).scalar().alias("n_input"),
        appended.agg(F.count(F.lit(1))).scalar().alias("n_inserted"))
    write_snapshot(report, f"{run}/report.parquet")
    return appended


def mark_synced(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Stamp markets whose request landed all three periods; writes the snapshot.

    ``now`` defaults to the latest ``requested_at`` of the landed responses.
    """
    t = Tables(spark, tables_dir)
    responses = t.candle_responses
    stamp = now if now is not None else _latest(responses, "requested_at")
    run = new_run_dir(spark, "mark_synced")
    write_snapshot(cl.mark_synced(t.markets, cl.complete_tickers(responses), stamp),
                   f"{run}/markets.parquet")
    return Tables(spark, run).markets


def candle_sync_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets, bars received and bars new per request group and in total."""
    t = Tables(spark, tables_dir)
    return cl.candle_sync_summary(t.candle_responses, t.candlesticks, t.markets)


def run_candle_load(spark: SparkSession, stored: DataFrame, markets: DataFrame,
                    responses: DataFrame, now, run_dir: str,
                    candles_path: str | None = None) -> dict:
    """Load landed responses: quarantine, append new bars, then stamp markets.

    Bodies are parsed once: the response status and the flagged bars are written
    to the run folder and every later step reads those files, which also cuts the
    lineage. New bars are appended to ``candles_path`` (default
    ``<run_dir>/candlesticks.parquet``) before the markets snapshot is written, so
    replaying after a crash between the two inserts nothing twice.
    """
    candles_path = candles_path or f"{run_dir}/candlesticks.parquet"
    status = cr.parsed_responses(responses).select(
        "response_id", "requested_at", "period_interval", "market_tickers", "http_status", "ok")
    write_snapshot(status, f"{run_dir}/responses.parquet")
    status = spark.read.parquet(f"{run_dir}/responses.parquet")
    flat = cr.flatten_candle_responses(cr.with_request_group(responses), keep=("request_group",))
    write_snapshot(cl.flag_bars(flat, markets), f"{run_dir}/bars.parquet")
    bars = spark.read.parquet(f"{run_dir}/bars.parquet")
    write_snapshot(status.where(~F.col("ok")), f"{run_dir}/quarantine/responses.parquet")
    bad = F.col("_orphan") | F.col("_null_required")
    requests = cr.with_request_group(status.select("market_tickers").distinct())
    write_snapshot(bars.where(bad).join(requests, "request_group", "left").drop("request_group"),
                   f"{run_dir}/quarantine/bars.parquet")
    valid = bars.where(~bad).drop("_orphan", "_null_required")
    ok = status.where("ok").select("market_tickers", "period_interval")
    write_snapshot(cl.load_summary(valid, ok, stored, markets), f"{run_dir}/summary.parquet")
    append_rows(cl.insert_new_candles(stored, valid.select(*CANDLE_COLUMNS)), candles_path)
    write_snapshot(cl.mark_synced(markets, cl.complete_tickers_of(ok), now),
                   f"{run_dir}/markets.parquet")
    return {"candlesticks": candles_path, "markets": f"{run_dir}/markets.parquet",
            "summary": f"{run_dir}/summary.parquet"}


def sync_candles(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Load landed candle responses; returns the whole next candlesticks table
    (stored bars plus the appended ones)."""
    t = Tables(spark, tables_dir)
    responses = t.candle_responses
    stamp = now if now is not None else latest_instant(responses, "requested_at")
    if stamp is None:
        return t.candlesticks
    run = new_run_dir(spark, "sync_candles")
    out = run_candle_load(spark, t.candlesticks, t.markets, responses, stamp, run)
    appended = spark.read.schema(t.candlesticks.schema).parquet(out["candlesticks"])
    return t.candlesticks.unionByName(appended).select(*CANDLE_COLUMNS)


# --- SQL statements of the results (DuckDB) ---------------------------------------------

_RAW_COLUMNS = """page_id, run_id, page_no, fetched_at, position, ticker, event_ticker, market_type,
       status, result, created_time, updated_time, open_time, close_time, latest_expiration_time,
       settlement_ts, volume, volume_fp, open_interest, open_interest_fp, is_mve"""

PARSE_MARKET_PAGES_SQL = "WITH " + LANDED_OBJECTS_CTE + f"\nSELECT {_RAW_COLUMNS} FROM raw"

NORMALIZE_MARKETS_SQL = "WITH " + LANDED_OBJECTS_CTE + """
SELECT page_id, position, ticker, event_ticker, market_type, created_time, updated_time, open_time,
       close_time, latest_expiration_time, status, volume, volume_fp, result, open_interest,
       open_interest_fp, settlement_ts, is_mve
FROM accepted"""

SYNC_LOWER_BOUND_SQL = SYNC_BOUND_SELECT

SETTLED_MARKETS_SQL = ("WITH bound AS (" + SYNC_BOUND_SELECT + "), " + LANDED_OBJECTS_CTE
                       + f"\nSELECT {_RAW_COLUMNS} FROM raw WHERE {SETTLED_WHERE}")

UPSERT_MARKETS_SQL = "WITH " + LANDED_OBJECTS_CTE + ",\n" + newest_cte() + MERGED_MARKETS_SELECT

SYNC_MARKETS_SQL = ("WITH bound AS (" + SYNC_BOUND_SELECT + "), " + LANDED_OBJECTS_CTE + """,
selected AS (
  SELECT a.* FROM accepted a JOIN raw r USING (page_id, position)
  WHERE """ + SETTLED_WHERE.replace("status", "r.status").replace("is_mve", "r.is_mve")
                       .replace("volume", "r.volume").replace("settlement_ts", "r.settlement_ts")
                       + "\n),\n" + newest_cte("selected") + MERGED_MARKETS_SELECT)

MARKET_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS n FROM markets GROUP BY status ORDER BY n DESC, status"""

FILL_MARKET_SERIES_CATEGORY_SQL = """
WITH links AS (SELECT DISTINCT event_ticker, series_ticker FROM market_events)
SELECT m.ticker, m.event_ticker, m.market_type, m.created_time, m.updated_time, m.open_time,
       m.close_time, m.latest_expiration_time, m.status, m.volume, m.volume_fp, m.result,
       m.open_interest, m.open_interest_fp, m.settlement_ts,
       coalesce(l.series_ticker, m.series_ticker) AS series_ticker,
       coalesce(s.category, m.category) AS category, m.candles_synced_at
FROM markets m LEFT JOIN links l USING (event_ticker) LEFT JOIN series s ON s.series_ticker = l.series_ticker"""

PENDING_MARKETS_SQL = """
SELECT ticker, close_time FROM markets
WHERE status = 'finalized' AND candles_synced_at IS NULL
ORDER BY close_time DESC NULLS LAST, ticker"""

PLAN_CANDLE_BACKFILL_SQL = """
WITH p AS (
  SELECT ticker, close_time, row_number() OVER (ORDER BY close_time DESC, ticker) AS r
  FROM markets
  WHERE status = 'finalized' AND candles_synced_at IS NULL AND close_time IS NOT NULL
),
g AS (
  SELECT CAST((r - 1) // 26 + 1 AS INTEGER) AS batch, min(close_time) AS first_close,
         max(close_time) AS last_close, string_agg(ticker, ',' ORDER BY r) AS tickers,
         CAST(count(*) AS INTEGER) AS n_markets
  FROM p GROUP BY 1
),
lb(period, secs) AS (VALUES (1, 9000), (60, 432000), (1440, 2592000))
SELECT batch, CAST(period AS INTEGER) AS period_interval,
       CAST(floor(epoch(first_close)) AS BIGINT) - secs AS start_ts,
       CAST(floor(epoch(last_close)) AS BIGINT) AS end_ts, tickers, n_markets
FROM g, lb"""

FLATTEN_CANDLE_RESPONSES_SQL = "WITH " + FLAT_BARS_CTE + """
SELECT response_id, ticker, period_interval, end_period_ts, price_open, price_high, price_low,
       price_close, volume, open_interest FROM flat"""

CANDLE_REQUEST_OVERFLOW_SQL = "WITH " + FLAT_BARS_CTE + """,
cnt AS (SELECT response_id, sum(coalesce(json_array_length(m->'candlesticks'), 0)) AS n
        FROM mkts GROUP BY response_id),
o AS (
  SELECT ok.response_id, ok.period_interval,
         CAST(CASE WHEN market_tickers = '' THEN 0 ELSE len(string_split(market_tickers, ',')) END
              AS INTEGER) AS n_tickers,
         CAST(coalesce(cnt.n, 0) AS BIGINT) AS n_candles
  FROM ok LEFT JOIN cnt USING (response_id)
)
SELECT *, n_tickers > 100 OR n_candles > 10000 AS over_cap FROM o"""

CHECK_CANDLE_CONSTRAINTS_SQL = "WITH " + FLAT_BARS_CTE + """,
per_key AS (
  SELECT ticker, period_interval, end_period_ts, sum(CAST(orphan AS BIGINT)) AS orphan,
         sum(CAST(null_required AS BIGINT)) AS null_required, count(*) AS n
  FROM flagged GROUP BY ticker, period_interval, end_period_ts
)
SELECT ticker, period_interval, end_period_ts, 'orphan' AS violation, orphan AS n_rows
FROM per_key WHERE orphan > 0
UNION ALL
SELECT ticker, period_interval, end_period_ts, 'null_required', null_required
FROM per_key WHERE null_required > 0
UNION ALL
SELECT ticker, period_interval, end_period_ts, 'duplicate_key', n FROM per_key WHERE n > 1"""

_REQUIRED = ["ticker", "event_ticker", "market_type", "created_time", "open_time", "status",
             "volume", "volume_fp", "open_interest", "open_interest_fp"]

CHECK_MARKET_CONSTRAINTS_SQL = (
    "WITH per AS (SELECT ticker, count(*) AS n, "
    + ", ".join(f"sum(CAST({c} IS NULL AS BIGINT)) AS null_{c}" for c in _REQUIRED)
    + " FROM markets GROUP BY ticker)\n"
    + "\nUNION ALL\n".join(
        f"SELECT ticker, 'null_{c}' AS violation, null_{c} AS n_rows FROM per WHERE null_{c} > 0"
        for c in _REQUIRED)
    + "\nUNION ALL\nSELECT ticker, 'duplicate_key', n FROM per WHERE n > 1")

INSERT_NEW_CANDLES_SQL = "WITH " + FLAT_BARS_CTE + "\nSELECT * FROM new_bars"

MARK_SYNCED_SQL = "WITH " + FLAT_BARS_CTE + f"""
SELECT {MARKET_COLUMNS_SQL},
       CASE WHEN ticker IN (SELECT ticker FROM complete)
            THEN (SELECT max(requested_at) FROM candle_responses)
            ELSE candles_synced_at END AS candles_synced_at
FROM markets"""

CANDLE_SYNC_SUMMARY_SQL = "WITH " + FLAT_BARS_CTE + """,
groups AS (SELECT DISTINCT market_tickers FROM ok),
new_keys AS (
  SELECT DISTINCT v.market_tickers, v.ticker, v.period_interval, v.end_period_ts FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM candlesticks s WHERE s.ticker = v.ticker
                    AND s.period_interval = v.period_interval AND s.end_period_ts = v.end_period_ts)
)
SELECT g.market_tickers,
       CAST(len(list_distinct(CASE WHEN g.market_tickers = '' THEN [] ELSE string_split(g.market_tickers, ',') END)) AS BIGINT) AS n_markets,
       (SELECT count(*) FROM valid v WHERE v.market_tickers = g.market_tickers) AS n_input,
       (SELECT count(*) FROM new_keys k WHERE k.market_tickers = g.market_tickers) AS n_inserted,
       CAST(NULL AS BIGINT) AS n_remaining
FROM groups g
UNION ALL
SELECT NULL, (SELECT count(*) FROM complete), (SELECT count(*) FROM valid),
       (SELECT count(*) FROM (SELECT DISTINCT ticker, period_interval, end_period_ts FROM new_keys)),
       (SELECT count(*) FROM markets WHERE status = 'finalized' AND candles_synced_at IS NULL
          AND ticker NOT IN (SELECT ticker FROM complete))"""

SYNC_CANDLES_SQL = "WITH " + FLAT_BARS_CTE + """
SELECT * FROM candlesticks
UNION ALL
SELECT * FROM new_bars"""
