"""Trade-based operators: de-duplication, OHLC bars, volume reconciliation, as-of prices.

Landed trades repeat (exact copies and late re-landings), so every operator
counts a trade once per ``trade_id``. The kept row is one whole copy: the
earliest landed, remaining ties broken by the row's values (NULLs first).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.functions.times import bar_end
from eventcast.operators import forecasts as fc
from eventcast.operators.asof import asof_latest
from eventcast.schemas import PERIODS, TRADE_COLUMNS


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per ``trade_id``; aggregated, so repeats are combined map-side."""
    first = F.min(F.struct("landed_at", "ticker", "ts", "price", "quantity", "taker_side"))
    return (trades.groupBy("trade_id").agg(first.alias("_t"))
            .select("trade_id", "_t.*").select(*TRADE_COLUMNS))


def trade_ohlc_bars(trades: DataFrame, periods=PERIODS) -> DataFrame:
    """1-minute, hourly and daily bars from trades, closed on the right.

    Open and close are the earliest and latest priced trades by ``(ts, trade_id)``,
    high and low the extreme prices (all NULL when no trade in the bar has a
    price); volume sums the quantity of all the bar's trades.
    """
    return bars_of(distinct_trades(trades), periods)


def bars_of(trades: DataFrame, periods=PERIODS) -> DataFrame:
    """:func:`trade_ohlc_bars` of trades that are distinct already.

    A bar never crosses the end of a bar of the periods' common multiple, so trades are dealt out by
    those. Each is then shuffled once, not once per period.
    """
    dealt = (trades.select("ticker", "ts", "trade_id", "price", "quantity", F.lit(1).alias("n"),
                           bar_end(F.col("ts"), math.lcm(*periods)).alias("_span"))
             .repartition("ticker", "_span"))
    return bars_within(dealt, "_span", periods).drop("_span")


def bars_within(trades: DataFrame, span: str, periods=PERIODS, *more: Column) -> DataFrame:
    """The bars of trades that are dealt out by ticker and ``span``, a column that no bar crosses.

    Trades with a null ``n`` are not counted. ``more`` are further aggregates of each bar.
    """
    per = F.array(*[F.lit(p) for p in periods])
    order = F.when(F.col("price").isNotNull(), F.struct("ts", "trade_id"))
    return (trades
            .withColumn("period_interval", F.explode(per))
            .withColumn("end_period_ts", bar_end(F.col("ts"), F.col("period_interval")))
            .groupBy("ticker", span, "period_interval", "end_period_ts")
            .agg(F.min_by("price", order).alias("price_open"),
                 F.max("price").alias("price_high"),
                 F.min("price").alias("price_low"),
                 F.max_by("price", order).alias("price_close"),
                 F.sum("quantity").alias("volume"),
                 F.count("n").alias("n_trades"), *more))


def market_volume_vs_trades(markets: DataFrame, trades: DataFrame) -> DataFrame:
    """Stored volume of every market against the summed quantity of its trades."""
    traded = (distinct_trades(trades).groupBy("ticker")
              .agg(F.sum("quantity").alias("traded"), F.count(F.lit(1)).alias("n_trades")))
    return (markets.select("ticker", "volume").join(traded, "ticker", "left")
            .select("ticker", "volume",
                    F.coalesce("traded", F.lit(0)).cast("long").alias("traded"),
                    F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"))
            .withColumn("diff", F.col("volume") - F.col("traded")))


def trade_forecast_pairs(markets: DataFrame, trades: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per market with a result and close time and per horizon, the last traded
    price at or before the cutoff (ties by the greatest ``trade_id``).

    A trade counts by its earliest landed copy, like everywhere else: later copies may differ.
    """
    probes = fc.horizon_probes(markets, require_sync=False)
    priced = distinct_trades(trades).where(F.col("price").isNotNull()).select("ticker", "ts", "trade_id", "price")
    matched = asof_latest(probes, priced, "ticker", F.col("cutoff"), F.col("ts"),
                          {"_price": (F.col("price"), None)}, fact_order=[F.col("trade_id")],
                          bucket_seconds=bucket_seconds)
    return matched.where(F.col("_price").isNotNull()).withColumnRenamed("_price", "price")


def brier_from_trades(markets: DataFrame, trades: DataFrame) -> DataFrame:
    """Brier score per horizon from last traded prices instead of candles."""
    return (fc.brier_scores(trade_forecast_pairs(markets, trades), price="price")
            .orderBy("_h").select("interval", "brier_score", "n_markets"))
