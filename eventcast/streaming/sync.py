"""Streaming market and candle syncs: what each micro-batch adds is kept, and Spark keeps the progress.

Every micro-batch writes to folders ``batch=<id>`` that a replay replaces, and reads only folders
of earlier ones. Stopping, restarting or replaying at any point therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.operators import candle_load as cl
from eventcast.operators import markets as mk
from eventcast.plans.sync import market_candidates
from eventcast.schemas import CANDLE_COLUMNS, CANDLE_KEY, MARKET_COLUMNS, SYNC_STATE_KEY
from eventcast.sources import market_pages as mp
from eventcast.sources.candle_responses import parsed_responses, response_quarantine
from eventcast.sources.tables import newest_version, read_if_any, write_batch
from eventcast.streaming.common import run_available

STAMPS = "ticker string, candles_synced_at timestamp, batch long"


# --- markets ---------------------------------------------------------------------------


def apply_page_batch(batch: DataFrame, batch_id: int, out_dir: str, base_markets: DataFrame,
                     base_state: DataFrame) -> None:
    """Add a micro-batch of pages and write the markets as all runs so far leave them.

    The pages of a run may come in several micro-batches, late ones too: each run's bound and each
    market's version are worked out from all candidates landed so far. These are kept as typed
    rows, so no page is parsed twice.
    """
    spark = batch.sparkSession
    candidates, rejected = market_candidates(batch)
    write_batch(mp.page_quarantine(batch), out_dir, "quarantine/pages", batch_id)
    write_batch(rejected, out_dir, "quarantine/objects", batch_id)
    write_batch(batch.select("page_id", "run_id", "fetched_at"), out_dir, "fetched", batch_id)
    write_batch(candidates, out_dir, "candidates", batch_id)
    fetched, found = (spark.read.parquet(f"{out_dir}/{t}").where(F.col("batch") <= batch_id).drop("batch")
                      for t in ("fetched", "candidates"))
    accepted = mk.accepted_by_runs(found, mk.sync_runs(fetched, found, base_state).checkpoint())
    last = accepted.groupBy("seq").agg(F.count("*").alias("n"), F.max("now").alias("now")).orderBy(F.desc("seq")).limit(1)
    write_batch(mk.newest_of_last_run(accepted), out_dir, "chosen", batch_id)
    chosen = spark.read.schema(base_markets.schema).parquet(f"{out_dir}/chosen/batch={batch_id}").drop(*MARKET_COLUMNS[15:])
    write_batch(mk.merge_markets(base_markets, chosen), out_dir, "markets", batch_id)
    state = last.select(F.lit(SYNC_STATE_KEY).alias("key"), F.col("n").cast("string").alias("value"), F.col("now").alias("updated"))
    kept = base_state.join(state.select("key"), "key", "left_anti")
    write_batch(kept.select("key", "value", "updated").unionByName(state), out_dir, "sync_state", batch_id)


def sync_markets_stream(pages: DataFrame, out_dir: str, checkpoint_dir: str,
                        base_markets: DataFrame, base_state: DataFrame) -> None:
    """Read landed pages as a stream and apply every sync run as one market sync."""
    run_available(pages.writeStream
                  .foreachBatch(lambda df, bid: apply_page_batch(df, bid, out_dir, base_markets, base_state))
                  .option("checkpointLocation", checkpoint_dir))


def read_markets(spark: SparkSession, out_dir: str, base_markets: DataFrame) -> DataFrame:
    """The markets as the last micro-batch left them."""
    return newest_version(spark, f"{out_dir}/markets", "batch", base_markets)


def read_sync_state(spark: SparkSession, out_dir: str, base_state: DataFrame) -> DataFrame:
    return newest_version(spark, f"{out_dir}/sync_state", "batch", base_state)


# --- candles ---------------------------------------------------------------------------


def first_requested(bars: DataFrame) -> DataFrame:
    """Per key the bar of the earliest request."""
    return (bars.groupBy(*CANDLE_KEY)
            .agg(F.min_by(F.struct(*CANDLE_COLUMNS[3:]), F.struct("requested_at", "response_id")).alias("_v"))
            .select(*CANDLE_KEY, "_v.*"))


def apply_response_batch(batch: DataFrame, batch_id: int, out_dir: str, base_candles: DataFrame, markets: DataFrame,
                         choose: Callable[[DataFrame], DataFrame] = first_requested) -> None:
    """Append the micro-batch's new bars, then stamp markets whose request is complete.

    Bars are stored by day, so only the days that the new bars fall on are searched for their keys.
    Bars that were set aside because their market was unknown are tried again. ``choose`` picks one
    of several new bars with the same key.
    """
    spark = batch.sparkSession
    write_batch(response_quarantine(batch), out_dir, "quarantine/responses", batch_id)
    write_batch(cl.bad_bars(batch, markets, keep=("requested_at",)), out_dir, "quarantine/bars", batch_id)
    bars = cl.valid_bars(batch, markets, keep=("requested_at",))
    waiting = spark.read.parquet(f"{out_dir}/quarantine/bars").where(
        (F.col("batch") < batch_id) & (F.col("reason") == "orphan")).select(*bars.columns)
    bars = bars.unionByName(cl.complete_bars(waiting).join(markets.select("ticker"), "ticker", "left_semi"))
    earlier = appended_candles(spark, out_dir, base_candles).where(F.col("batch") < batch_id)
    new = cl.new_bars(cl.new_bars(choose(bars).checkpoint(), base_candles), earlier).select(*CANDLE_COLUMNS)
    # Dealt out by day for the write, in parts of even size.
    write_batch(new.withColumn("day", F.to_date("end_period_ts")).hint("rebalance", "day"), out_dir, "candlesticks", batch_id, by=("day",))
    answers = parsed_responses(batch).select("response_id", "market_tickers", "period_interval", "requested_at", "ok")
    known = read_if_any(spark, f"{out_dir}/answers", answers.withColumn("batch", F.lit(0)).schema)
    groups = (known.where(F.col("batch") < batch_id).drop("batch")
              .join(answers.select("market_tickers").distinct(), "market_tickers", "left_semi").unionByName(answers).where("ok"))
    now = groups.agg(F.max("requested_at").alias("v")).select("v").scalar()
    write_batch(cl.complete_tickers_of(groups).select("ticker", now.alias("candles_synced_at")), out_dir, "stamps", batch_id)
    write_batch(answers, out_dir, "answers", batch_id)


def sync_candles_stream(responses: DataFrame, out_dir: str, checkpoint_dir: str,
                        base_candles: DataFrame, base_markets: DataFrame) -> None:
    """Read landed candle responses as a stream and load each micro-batch once."""
    run_available(responses.writeStream
                  .foreachBatch(lambda df, bid: apply_response_batch(df, bid, out_dir, base_candles,
                                                                     base_markets))
                  .option("checkpointLocation", checkpoint_dir))


def appended_candles(spark: SparkSession, out_dir: str, base_candles: DataFrame) -> DataFrame:
    """Bars of all micro-batches, with their ``day`` and ``batch``."""
    schema = base_candles.withColumns({"day": F.to_date("end_period_ts"), "batch": F.lit(0)}).schema
    return read_if_any(spark, f"{out_dir}/candlesticks", schema)


def read_candles(spark: SparkSession, out_dir: str, base_candles: DataFrame) -> DataFrame:
    """Stored bars plus those of every micro-batch."""
    return base_candles.unionByName(appended_candles(spark, out_dir, base_candles).select(*base_candles.columns))


def read_stamped_markets(spark: SparkSession, out_dir: str, base_markets: DataFrame) -> DataFrame:
    """The markets with the latest time at which their candles were loaded."""
    stamps = (read_if_any(spark, f"{out_dir}/stamps", STAMPS).groupBy("ticker")
              .agg(F.max("candles_synced_at").alias("stamp")))
    synced = F.coalesce("stamp", "candles_synced_at")
    return base_markets.join(stamps, "ticker", "left").withColumn("candles_synced_at", synced).select(*MARKET_COLUMNS)
