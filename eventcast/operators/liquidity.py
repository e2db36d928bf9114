"""Liquidity from the ticker channel: quoted spreads.

The ticker channel carries the best yes bid and ask of every market. A market's
liquidity is its median quoted spread (``yes_ask - yes_bid`` over quotes with
both sides and a non-negative spread), estimated with ``percentile_approx`` so a
market with a huge share of the feed is summarised by a bounded sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.operators import forecasts as fc
from eventcast.sources.ticker_feed import ticker_quotes

# Spread buckets in cents: (name, largest median spread in the bucket).
SPREAD_BUCKETS = [("tight", 2), ("medium", 5)]
WIDE, NO_QUOTES = "wide", "none"


def usable_quotes(messages: DataFrame) -> DataFrame:
    q = ticker_quotes(messages)
    return q.where(F.col("yes_bid").isNotNull() & F.col("yes_ask").isNotNull()
                   & (F.col("yes_ask") >= F.col("yes_bid")))


def median_spreads(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(ticker, median_spread, n_quotes)`` per market from its usable quotes."""
    return (usable_quotes(messages)
            .groupBy(F.col("market_ticker").alias("ticker"))
            .agg(F.percentile_approx(F.col("yes_ask") - F.col("yes_bid"), 0.5, accuracy)
                 .alias("median_spread"), F.count(F.lit(1)).alias("n_quotes")))


def spread_bucket(spread):
    expr = F.when(spread.isNull(), F.lit(NO_QUOTES))
    for name, top in SPREAD_BUCKETS:
        expr = expr.when(spread <= top, F.lit(name))
    return expr.otherwise(F.lit(WIDE))


def brier_by_liquidity(markets: DataFrame, candles: DataFrame, messages: DataFrame) -> DataFrame:
    """Brier score per horizon and spread bucket, pairs as in the flagship report."""
    spreads = median_spreads(messages)
    with_l = (markets.join(spreads, "ticker", "left")
              .withColumn("liquidity", spread_bucket(F.col("median_spread"))))
    pairs = fc.forecast_pairs(with_l, candles, "latest", extra=("liquidity", "median_spread"))
    order = F.when(F.col("liquidity") == "tight", 0).when(F.col("liquidity") == "medium", 1) \
        .when(F.col("liquidity") == "wide", 2).otherwise(3)
    return (pairs.groupBy("liquidity", "interval", "_h")
            .agg(F.sum(fc.squared_error_cents(F.col("price_close"), F.col("outcome"))).alias("_sse"),
                 F.count(F.lit(1)).alias("n_markets"),
                 F.avg("median_spread").alias("mean_spread"))
            .withColumn("brier_score", F.col("_sse") / (F.col("n_markets") * F.lit(10000.0)))
            .orderBy(order, "_h")
            .select("liquidity", "interval", "brier_score", "n_markets", "mean_spread"))
