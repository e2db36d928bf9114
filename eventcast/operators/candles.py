"""Range fetches over stored candles and backfill coverage per market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.operators.candle_load import lookback_array
from eventcast.operators.markets import as_column
from eventcast.operators.search import KeySet, _keep_keys
from eventcast.schemas import CANDLE_COLUMNS


def candles_in_range(candles: DataFrame, period: int, start: dt.datetime, end: dt.datetime,
                     tickers: KeySet = None) -> DataFrame:
    """Stored candles of one period for ``tickers`` (all when omitted) with
    ``start <= end_period_ts <= end``."""
    rows = candles.where((F.col("period_interval") == period)
                         & F.col("end_period_ts").between(as_column(start), as_column(end)))
    return _keep_keys(rows, "ticker", tickers).select(*CANDLE_COLUMNS)


def candles_in_range_with_prior(candles: DataFrame, period: int, start: dt.datetime,
                                end: dt.datetime, tickers: KeySet = None) -> DataFrame:
    """:func:`candles_in_range` plus, per ticker, its latest candle of the period strictly
    before ``start`` (flagged ``before_start``), found by a per-ticker aggregate."""
    inside = candles_in_range(candles, period, start, end, tickers).withColumn(
        "before_start", F.lit(False))
    earlier = _keep_keys(candles.where((F.col("period_interval") == period)
                                       & (F.col("end_period_ts") < as_column(start))),
                         "ticker", tickers)
    prior = (earlier.groupBy("ticker")
             .agg(F.max_by(F.struct(*CANDLE_COLUMNS), F.col("end_period_ts")).alias("_c"))
             .select("_c.*").withColumn("before_start", F.lit(True)))
    return inside.unionByName(prior)


def candle_coverage(markets: DataFrame, candles: DataFrame) -> DataFrame:
    """Per synced market with a close time and per period: bars inside the
    look-back window ``[close - look-back, close]``, how many are priced, how
    many lie outside, and the first and last end inside."""
    mp = (markets.where(F.col("candles_synced_at").isNotNull() & F.col("close_time").isNotNull())
          .select("ticker", "close_time", F.inline(lookback_array()))
          .withColumn("_lo", F.timestamp_micros(F.unix_micros("close_time") - F.col("lookback").cast("long") * 1_000_000))
          .select("ticker", F.col("period_interval").cast("int").alias("period_interval"),
                  "_lo", F.col("close_time").alias("_hi")))
    bars = candles.select("ticker", "period_interval", "end_period_ts", "price_close")
    inside = F.col("end_period_ts").between(F.col("_lo"), F.col("_hi"))
    agg = (bars.join(mp, ["ticker", "period_interval"])
           .groupBy("ticker", "period_interval")
           .agg(F.count(F.when(inside, F.lit(1))).alias("n_bars"),
                F.count(F.when(inside & F.col("price_close").isNotNull(), F.lit(1))).alias("n_priced"),
                F.count(F.when(~inside, F.lit(1))).alias("n_outside"),
                F.min(F.when(inside, F.col("end_period_ts"))).alias("first_end"),
                F.max(F.when(inside, F.col("end_period_ts"))).alias("last_end")))
    return (mp.select("ticker", "period_interval").join(agg, ["ticker", "period_interval"], "left")
            .select("ticker", "period_interval",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("n_bars", "n_priced", "n_outside")],
                    "first_end", "last_end"))
