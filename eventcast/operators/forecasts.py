"""Forecast pairs at fixed horizons before close, and Brier scores over them.

A *pair* is an eligible market at one horizon together with the price of the
candle it was matched to. Eligible markets have a result, a close time and a
candle sync stamp. Each market is expanded into one probe row per horizon by a
generator (no join). :func:`latest_at_horizons` finds the candles of all
horizons in one pass over them.

Two matching modes:

``latest``
    The candle of the same ticker, of *any* period, with the greatest end time at
    or before the cutoff; on equal end times the horizon's own period wins. The
    pair counts only if that candle has the horizon's period and a close price.
    A newer bar of another resolution, or an unpriced bar, therefore drops the
    market from that horizon.
``usable``
    Among candles of the horizon's period with a close price, the one with the
    greatest end time at or before the cutoff. Bars of other periods never hide
    a match, so every horizon has at least as many pairs as in ``latest``.

Scores are computed from integer cents: the sum of ``(price - 100*outcome)^2``
is exact, so the mean does not depend on summation order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.functions.times import MICROS_PER_MINUTE, minutes_before, whole_minutes_between
from eventcast.schemas import HORIZONS

MODES = ("latest", "usable")


def horizon_array() -> Column:
    """The horizons as an array of structs ``(interval, minutes, period, _h)``."""
    return F.array(*[
        F.struct(F.lit(name).alias("interval"), F.lit(minutes).alias("minutes"),
                 F.lit(period).alias("period"), F.lit(i).alias("_h"))
        for i, (name, minutes, period) in enumerate(HORIZONS)
    ])


def outcome_of(result: Column) -> Column:
    """1 when the result is exactly ``yes``, else 0 (``no``, ``void``, empty text)."""
    return F.when(result == F.lit("yes"), F.lit(1)).otherwise(F.lit(0))


def eligible_markets(markets: DataFrame, require_sync: bool = True) -> DataFrame:
    cond = F.col("result").isNotNull() & F.col("close_time").isNotNull()
    if require_sync:
        cond = cond & F.col("candles_synced_at").isNotNull()
    return markets.where(cond)


def horizon_probes(markets: DataFrame, extra: Sequence[str] = (),
                   require_sync: bool = True) -> DataFrame:
    """One row per eligible market and horizon with its cutoff time."""
    return (eligible_markets(markets, require_sync)
            .select("ticker", outcome_of(F.col("result")).alias("outcome"), "volume",
                    "open_interest", "close_time", *extra, F.inline(horizon_array()))
            .withColumn("cutoff", minutes_before(F.col("close_time"), F.col("minutes"))))


def latest_at_horizons(markets: DataFrame, facts: DataFrame, order: Callable[[int], Column],
                       value: Column) -> DataFrame:
    """Per market and horizon, the fact of its ticker with the greatest order at or before the cutoff.

    ``facts`` has ``ticker`` and ``_t`` (its time in microseconds); ``order`` gives a number for a
    horizon's candle period, NULL for facts that don't count. One aggregate with a condition for
    each horizon serves all of them: facts are read once, combined where they are read, and never
    sorted. Returns ``ticker``, ``close_time``, ``_h``, ``_order`` and ``_value``.
    """
    scored = markets.select("ticker", "close_time").distinct()
    close, picks = F.unix_micros("close_time"), []
    for h, (_, minutes, period) in enumerate(HORIZONS):
        rank = F.when(F.col("_t") <= close - minutes * MICROS_PER_MINUTE, order(period))
        picks += [F.max(rank).alias(f"_o{h}"), F.max_by(value, rank).alias(f"_v{h}")]
    found = facts.join(scored, "ticker").groupBy("ticker", "close_time").agg(*picks)
    return found.select("ticker", "close_time", F.inline(F.array(*[
        F.struct(F.lit(h).alias("_h"), F.col(f"_o{h}").alias("_order"), F.col(f"_v{h}").alias("_value"))
        for h in range(len(HORIZONS))]))).where(F.col("_order").isNotNull())


def forecast_pairs(markets: DataFrame, candles: DataFrame, mode: str = "latest",
                   extra: Sequence[str] = ()) -> DataFrame:
    """Counted pairs with ``interval``, ``_h`` (horizon order), ``ticker``,
    ``price_close``, ``forecast``, ``outcome``, ``volume``, ``open_interest``,
    ``candle_end``, ``age_minutes`` and any ``extra`` market columns."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    # Twice the time, and one more for the horizon's own period: that one wins among bars of one end.
    twice = F.col("_t") * 2
    if mode == "latest":
        def order(period: int) -> Column:
            return twice + (F.col("period_interval") == period).cast("long")
    else:
        def order(period: int) -> Column:
            return F.when((F.col("period_interval") == period) & F.col("price_close").isNotNull(), twice + 1)
    bars = candles.select("ticker", "period_interval", "price_close", F.unix_micros("end_period_ts").alias("_t"))
    found = (latest_at_horizons(eligible_markets(markets), bars, order, F.col("price_close"))
             .where((F.col("_order") % 2 == 1) & F.col("_value").isNotNull()))
    pairs = horizon_probes(markets, extra).join(found, ["ticker", "close_time", "_h"])
    candle_end = F.timestamp_micros(F.expr("_order div 2"))
    return pairs.select(
        "interval", "_h", "ticker", F.col("_value").alias("price_close"),
        (F.col("_value").cast("double") / F.lit(100.0)).alias("forecast"),
        F.col("outcome").cast("int").alias("outcome"),
        "volume", "open_interest", candle_end.alias("candle_end"),
        whole_minutes_between(candle_end, F.col("cutoff")).alias("age_minutes"),
        *extra,
    )


def forecasts_at_horizons(markets: DataFrame, candles: DataFrame, mode: str = "latest") -> DataFrame:
    """Per-market forecasts at each horizon, as the Brier report scores them."""
    return forecast_pairs(markets, candles, mode).select(
        "interval", "ticker", "forecast", "outcome", "volume", "open_interest",
        "candle_end", "age_minutes")


def squared_error_cents(price: Column, outcome: Column) -> Column:
    """``(price - 100*outcome)^2`` as an exact integer (ten-thousandths of a Brier point)."""
    d = price.cast("long") - F.lit(100) * outcome.cast("long")
    return d * d


def brier_scores(pairs: DataFrame, by: Sequence[str] = (), price: str = "price_close") -> DataFrame:
    """Mean squared error and pair count per ``by`` columns and horizon, in horizon order."""
    return (pairs.groupBy(*by, "interval", "_h")
            .agg(F.sum(squared_error_cents(F.col(price), F.col("outcome"))).alias("_sse"),
                 F.count(F.lit(1)).alias("n_markets"))
            .select(*by, "interval", "_h",
                    (F.col("_sse").cast("double") / (F.col("n_markets") * F.lit(10000.0))
                     ).alias("brier_score"),
                    "n_markets"))


def brier_by_horizon(markets: DataFrame, candles: DataFrame, mode: str = "latest") -> DataFrame:
    """Brier score and market count per horizon, horizons without a pair omitted."""
    return (brier_scores(forecast_pairs(markets, candles, mode))
            .orderBy("_h").select("interval", "brier_score", "n_markets"))
