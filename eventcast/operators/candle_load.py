"""Candle backfill and load: plan requests, validate bars, insert new keys, stamp markets.

The load runs in this order so a crash at any point is safe to replay:
bars are appended before markets are stamped, and re-running inserts nothing
that is already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.operators.markets import as_column
from eventcast.operators.ranking import global_row_number
from eventcast.schemas import (BACKFILL_BATCH_SIZE, CANDLE_COLUMNS, CANDLE_KEY,
                               LOOKBACK_SECONDS, MARKET_COLUMNS, PERIODS,
                               REQUIRED_MARKET_COLUMNS)
from eventcast.sources.candle_responses import flatten_candle_responses, ok_responses, ticker_list, with_request_group

# --- pending work and the request plan -------------------------------------------------


def pending_filter() -> Column:
    return (F.col("status") == F.lit("finalized")) & F.col("candles_synced_at").isNull()


def pending_markets(markets: DataFrame) -> DataFrame:
    """Finalized markets still awaiting candles, newest close first (nulls last), then ticker."""
    return (markets.where(pending_filter()).select("ticker", "close_time")
            .orderBy(F.desc_nulls_last("close_time"), F.asc("ticker")))


def lookback_array() -> Column:
    return F.array(*[F.struct(F.lit(p).alias("period_interval"), F.lit(s).alias("lookback"))
                     for p, s in LOOKBACK_SECONDS])


def plan_candle_backfill(markets: DataFrame, batch_size: int = BACKFILL_BATCH_SIZE) -> DataFrame:
    """Request manifest: pending markets with a close time, ranked by close time
    descending then ticker, cut into batches; one row per batch and period with the
    shared request window and the batch's tickers in rank order."""
    pending = markets.where(pending_filter() & F.col("close_time").isNotNull()).select(
        "ticker", "close_time")
    ranked = global_row_number(pending, [F.desc("close_time"), F.asc("ticker")], "rank")
    batches = (ranked.withColumn("batch", (F.floor((F.col("rank") - 1) / batch_size) + 1).cast("int"))
               .groupBy("batch")
               .agg(F.min("close_time").alias("_first"), F.max("close_time").alias("_last"),
                    F.sort_array(F.collect_list(F.struct("rank", "ticker"))).alias("_t"),
                    F.count(F.lit(1)).cast("int").alias("n_markets")))
    return batches.select(
        "batch", F.inline(lookback_array()),
        F.array_join(F.transform("_t", lambda x: x["ticker"]), ",").alias("tickers"),
        "n_markets", "_first", "_last",
    ).select("batch", F.col("period_interval").cast("int").alias("period_interval"),
             (F.unix_seconds("_first") - F.col("lookback")).cast("long").alias("start_ts"),
             F.unix_seconds("_last").cast("long").alias("end_ts"), "tickers", "n_markets")


def backfill_quarantine(markets: DataFrame) -> DataFrame:
    """Pending markets that cannot be batched because they have no close time."""
    return (markets.where(pending_filter() & F.col("close_time").isNull())
            .select("ticker", F.lit("null_close_time").alias("reason")))


# --- bar validation ---------------------------------------------------------------------


def flag_bars(bars: DataFrame, markets: DataFrame) -> DataFrame:
    """Bars with ``_orphan`` (no such stored market) and ``_null_required`` flags."""
    return _bar_flags(bars, markets)


def _bar_flags(bars: DataFrame, markets: DataFrame) -> DataFrame:
    known = markets.select("ticker").distinct().withColumn("_known", F.lit(True))
    return (bars.join(known, "ticker", "left")
            .withColumn("_orphan", F.col("_known").isNull())
            .withColumn("_null_required", F.col("end_period_ts").isNull()
                        | F.col("volume").isNull() | F.col("open_interest").isNull())
            .drop("_known"))


def valid_bars(responses: DataFrame, markets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bars of successful responses whose ticker is a stored market and whose
    required values are present, repeats kept."""
    flagged = _bar_flags(flatten_candle_responses(responses, keep), markets)
    return flagged.where(~F.col("_orphan") & ~F.col("_null_required")).drop(
        "_orphan", "_null_required")


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars with all required values."""
    return bars.where(F.col("end_period_ts").isNotNull() & F.col("volume").isNotNull() & F.col("open_interest").isNotNull())


def bad_bars(responses: DataFrame, markets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Incoming bars that break a table rule, each with its reason."""
    flagged = _bar_flags(flatten_candle_responses(responses, keep), markets)
    return (flagged.where(F.col("_orphan") | F.col("_null_required"))
            .withColumn("reason", F.when(F.col("_orphan"), F.lit("orphan"))
                        .otherwise(F.lit("null_required")))
            .drop("_orphan", "_null_required"))


def check_candle_constraints(bars: DataFrame, markets: DataFrame) -> DataFrame:
    """One row per violated rule and bar key: ``orphan`` (no such market),
    ``null_required`` (a required value is NULL) or ``duplicate_key`` (more than
    one incoming bar with the key); ``n_rows`` counts the offending bars."""
    flagged = _bar_flags(bars, markets)
    per_key = (flagged.groupBy(*CANDLE_KEY)
               .agg(F.sum(F.col("_orphan").cast("long")).alias("orphan"),
                    F.sum(F.col("_null_required").cast("long")).alias("null_required"),
                    F.count(F.lit(1)).alias("_n")))
    return (per_key.select(*CANDLE_KEY, F.inline(F.array(
        F.struct(F.lit("orphan").alias("violation"), F.col("orphan").alias("n_rows")),
        F.struct(F.lit("null_required").alias("violation"), F.col("null_required").alias("n_rows")),
        F.struct(F.lit("duplicate_key").alias("violation"),
                 F.when(F.col("_n") > 1, F.col("_n")).otherwise(F.lit(0)).alias("n_rows")),
    ))).where(F.col("n_rows") > 0))


def check_market_constraints(markets: DataFrame) -> DataFrame:
    """Stored-market rule violations: ``null_<column>`` for each required column that
    is NULL in some row of a ticker, and ``duplicate_key`` when a ticker repeats."""
    per_ticker = markets.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"null_{c}") for c in REQUIRED_MARKET_COLUMNS])
    checks = [F.struct(F.lit(f"null_{c}").alias("violation"), F.col(f"null_{c}").alias("n_rows"))
              for c in REQUIRED_MARKET_COLUMNS]
    checks.append(F.struct(F.lit("duplicate_key").alias("violation"),
                           F.when(F.col("_n") > 1, F.col("_n")).otherwise(F.lit(0)).alias("n_rows")))
    return per_ticker.select("ticker", F.inline(F.array(*checks))).where(F.col("n_rows") > 0)


# --- insert and stamp -------------------------------------------------------------------

_VALUE_ORDER = ["price_close", "price_open", "price_high", "price_low", "volume", "open_interest"]


def one_bar_per_key(bars: DataFrame) -> DataFrame:
    """Per key the greatest bar by close, open, high, low, volume, open interest
    (NULLs lowest). Bars are dealt out by key first: few keys repeat, so combining bars
    before the shuffle would hold nearly all of a task's rows in memory."""
    best = F.max(F.struct(*[F.col(c) for c in _VALUE_ORDER]))
    return bars.repartition(*CANDLE_KEY).groupBy(*CANDLE_KEY).agg(best.alias("_v")).select(
        *CANDLE_KEY, *[F.col(f"_v.{c}").alias(c) for c in _VALUE_ORDER]).select(*CANDLE_COLUMNS)


def new_bars(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming bars (one per key, already computed) whose key is not stored.

    Only the days that the incoming bars fall on are searched: a stored table that is partitioned by
    ``day`` is pruned to them, and any other skips the files and row groups outside their range.
    """
    days = [r[0] for r in incoming.select(F.to_date("end_period_ts")).distinct().collect()]
    if "day" in stored.columns:
        near = stored.where(F.col("day").isin(days))
    else:
        near = stored.where(F.to_date("end_period_ts").isin(days))
        if days:
            near = near.where(F.col("end_period_ts").between(F.lit(min(days)).cast("timestamp"),
                                                             F.lit(max(days) + dt.timedelta(1)).cast("timestamp")))
    return incoming.join(near.select(*CANDLE_KEY), CANDLE_KEY, "left_anti")


def insert_new_candles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming bars (one per key) whose key is not stored: exactly the rows to append.
    Stored bars always win, so running again after the append yields nothing."""
    return one_bar_per_key(incoming).join(_stored_keys(stored), CANDLE_KEY, "left_anti")


def _stored_keys(stored: DataFrame) -> DataFrame:
    """Keys to join with. In memory they take many times the size of their files, by which Spark
    would choose to broadcast them."""
    return stored.select(*CANDLE_KEY).hint("merge")


def complete_tickers(responses: DataFrame) -> DataFrame:
    """Tickers listed in a ``market_tickers`` value whose successful responses cover
    every candle period; one row per distinct ticker."""
    return complete_tickers_of(ok_responses(responses))


def complete_tickers_of(ok: DataFrame) -> DataFrame:
    """:func:`complete_tickers` over already-checked successful responses
    (``market_tickers``, ``period_interval``)."""
    groups = (ok.where(F.col("period_interval").isin(*PERIODS))
              .groupBy("market_tickers")
              .agg(F.count_distinct("period_interval").alias("_np"))
              .where(F.col("_np") == len(PERIODS)))
    return groups.select(F.explode(ticker_list(F.col("market_tickers"))).alias("ticker")).distinct()


def mark_synced(markets: DataFrame, complete: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """The markets table with ``candles_synced_at = now`` for every complete ticker,
    whether or not it returned bars or was stamped before; nothing else changes."""
    hit = complete.select("ticker").distinct().withColumn("_hit", F.lit(True))
    return (markets.join(hit, "ticker", "left")
            .withColumn("candles_synced_at",
                        F.when(F.col("_hit"), as_column(now)).otherwise(F.col("candles_synced_at")))
            .select(*MARKET_COLUMNS))


def candle_sync_summary(responses: DataFrame, stored: DataFrame, markets: DataFrame) -> DataFrame:
    """Per ``market_tickers`` group of successful responses and in total: markets
    listed, valid bars received, new keys inserted; the total row also counts the
    finalized markets still pending after the load."""
    bars = valid_bars(with_request_group(responses), markets, keep=("request_group",))
    return load_summary(bars, ok_responses(responses).select("market_tickers", "period_interval"),
                        stored, markets)


def load_summary(bars: DataFrame, ok: DataFrame, stored: DataFrame, markets: DataFrame) -> DataFrame:
    """:func:`candle_sync_summary` from valid bars carrying ``request_group`` and the
    successful responses' ``(market_tickers, period_interval)``."""
    new_keys = (bars.select("request_group", *CANDLE_KEY).repartition(*CANDLE_KEY).distinct()
                .join(_stored_keys(stored), CANDLE_KEY, "left_anti"))
    groups = with_request_group(ok.select("market_tickers").distinct()).select(
        "market_tickers", "request_group",
        F.size(F.array_distinct(ticker_list(F.col("market_tickers")))).cast("long").alias("n_markets"))
    n_input = bars.groupBy("request_group").agg(F.count(F.lit(1)).alias("n_input"))
    n_new = new_keys.groupBy("request_group").agg(F.count(F.lit(1)).alias("n_inserted"))
    per_group = (groups.join(n_input, "request_group", "left").join(n_new, "request_group", "left")
                 .select("market_tickers", "n_markets",
                         F.coalesce("n_input", F.lit(0)).alias("n_input"),
                         F.coalesce("n_inserted", F.lit(0)).alias("n_inserted"),
                         F.lit(None).cast("long").alias("n_remaining")))
    complete = complete_tickers_of(ok)
    n_complete = complete.agg(F.count(F.lit(1)).alias("v")).select("v").scalar()
    total_input = bars.agg(F.count(F.lit(1)).alias("v")).select("v").scalar()
    total_new = new_keys.select(*CANDLE_KEY).distinct().agg(F.count(F.lit(1)).alias("v")).select("v").scalar()
    remaining = (markets.where(pending_filter()).join(complete, "ticker", "left_anti")
                 .agg(F.count(F.lit(1)).alias("v")).select("v").scalar())
    total = markets.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("market_tickers"), n_complete.alias("n_markets"),
        total_input.alias("n_input"), total_new.alias("n_inserted"), remaining.alias("n_remaining"))
    return per_group.unionByName(total)
