"""Brier scores sliced by market attributes: category, volume, open interest, liquidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.operators import forecasts as fc
from eventcast.operators.ranking import global_row_number
from eventcast.operators.search import market_categories


def brier_by_category(markets: DataFrame, candles: DataFrame, events: DataFrame,
                      series: DataFrame) -> DataFrame:
    """Brier score per category (from the market's event series) and horizon."""
    with_cat = markets.drop("category").join(market_categories(markets, events, series),
                                             "ticker", "left")
    pairs = fc.forecast_pairs(with_cat, candles, "latest", extra=("category",))
    return (fc.brier_scores(pairs, by=["category"])
            .orderBy(F.asc_nulls_last("category"), "_h")
            .select("category", "interval", "brier_score", "n_markets"))


def brier_by_threshold(markets: DataFrame, candles: DataFrame, column: str, minimum: int) -> DataFrame:
    """Brier score per horizon over markets whose ``column`` is at least ``minimum``."""
    return fc.brier_by_horizon(markets.where(F.col(column) >= F.lit(minimum)), candles, "latest")


def volume_buckets(markets: DataFrame, k: int) -> DataFrame:
    """``(ticker, bucket, volume)`` for eligible markets: rank ``r`` by volume then
    ticker among the ``N`` eligible, bucket ``floor((r - 1) * k / N) + 1``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    eligible = fc.eligible_markets(markets).select("ticker", "volume")
    ranked = global_row_number(eligible, [F.asc_nulls_first("volume"), F.asc("ticker")], "_r")
    n = eligible.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return ranked.select("ticker", "volume",
                         (F.floor((F.col("_r") - 1) * k / n) + 1).cast("int").alias("bucket"))


def brier_by_volume_bucket(markets: DataFrame, candles: DataFrame, k: int) -> DataFrame:
    """Brier score per exact volume-rank bucket and horizon, with each bucket's volume range."""
    buckets = volume_buckets(markets, k)
    ranges = buckets.groupBy("bucket").agg(F.min("volume").alias("min_volume"),
                                          F.max("volume").alias("max_volume"))
    with_b = markets.join(buckets.select("ticker", "bucket"), "ticker", "left")
    pairs = fc.forecast_pairs(with_b, candles, "latest", extra=("bucket",))
    return (fc.brier_scores(pairs, by=["bucket"]).join(F.broadcast(ranges), "bucket")
            .orderBy("bucket", "_h")
            .select("bucket", "interval", "brier_score", "n_markets", "min_volume", "max_volume"))


def brier_by_volume_bucket_approx(markets: DataFrame, candles: DataFrame, k: int,
                                  accuracy: int = 10000) -> DataFrame:
    """Brier score per volume bucket with cut points from approximate quantiles.

    The ``k - 1`` cuts come from one ``percentile_approx`` pass (rank error at most
    ``N / accuracy``) and reach every row as a scalar subquery; a market's bucket
    is one plus the number of cuts strictly below its volume.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    bucket = F.lit(1)
    if k > 1:
        cuts = fc.eligible_markets(markets).agg(F.percentile_approx(
            "volume", [j / k for j in range(1, k)], accuracy).alias("c")).select("c").scalar()
        for j in range(1, k):
            bucket = bucket + F.when(F.element_at(cuts, j) < F.col("volume"), 1).otherwise(0)
    bucket = bucket.cast("int")
    with_b = markets.withColumn("bucket", bucket)
    pairs = fc.forecast_pairs(with_b, candles, "latest", extra=("bucket",))
    return (fc.brier_scores(pairs, by=["bucket"]).orderBy("bucket", "_h")
            .select("bucket", "interval", "brier_score", "n_markets"))


def calibration_by_horizon(markets: DataFrame, candles: DataFrame) -> DataFrame:
    """Reliability table: per horizon and price decile, mean forecast and yes rate."""
    pairs = fc.forecast_pairs(markets, candles, "latest")
    decile = F.least(F.greatest(F.floor(F.col("price_close") / 10), F.lit(0)), F.lit(9)).cast("int")
    return (pairs.withColumn("bucket", decile)
            .groupBy("interval", "_h", "bucket")
            .agg(F.count(F.lit(1)).alias("n_markets"),
                 F.sum("price_close").alias("_sp"), F.sum("outcome").alias("_sy"))
            .orderBy("_h", "bucket")
            .select("interval", "bucket", "n_markets",
                    (F.col("_sp") / (F.col("n_markets") * F.lit(100.0))).alias("mean_forecast"),
                    (F.col("_sy") / F.col("n_markets").cast("double")).alias("yes_rate")))
