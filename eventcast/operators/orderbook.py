"""Order-book snapshots: the state of a market's book at fixed times, and what it tells.

A snapshot is a group of rows, one per price level, that share a market and a time. Both sides are
bids: a bid of 40 for *no* is an offer to sell *yes* at 60. The snapshot a report needs is first
found by its time alone; only the levels of chosen snapshots are then put together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.operators.forecasts import horizon_probes, latest_at_horizons
from eventcast.operators.logistic import fit_logistic, linear, probability
from eventcast.operators.markets import as_column

SPLIT = dt.datetime(2024, 4, 15)  # markets that close earlier train the models, the others test them


def resting_bids(snapshots: DataFrame) -> DataFrame:
    """Levels of either side with contracts, under the market's ``ticker``; copies may remain."""
    return (snapshots.where(F.col("side").isin("yes", "no") & (F.col("quantity") > 0))
            .select(F.col("market_ticker").alias("ticker"), "ts", "side", "price", "quantity"))


def books(bids: DataFrame) -> DataFrame:
    """One row per snapshot: best bid and ask for *yes* in cents and contracts on each side."""
    yes, no = F.col("side") == "yes", F.col("side") == "no"
    depth = [F.coalesce(F.sum(F.when(side, F.col("quantity"))), F.lit(0)).alias(name)
             for name, side in (("yes_depth", yes), ("no_depth", no))]
    return (bids.distinct().groupBy("ticker", "ts")
            .agg(F.max(F.when(yes, F.col("price"))).alias("yes_bid"),
                 (100 - F.max(F.when(no, F.col("price")))).alias("yes_ask"), *depth))


def orderbook_snapshot_features(markets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Features of each resolved market's latest snapshot at or before each horizon, and the outcome.

    An empty side leaves its price, the spread and the mid price NULL.
    """
    bids = resting_bids(snapshots)
    settled = markets.where(F.col("result").isNotNull() & F.col("close_time").isNotNull())
    times = bids.select("ticker", F.unix_micros("ts").alias("_t"))
    found = (latest_at_horizons(settled, times, lambda _: F.col("_t"), F.lit(1))
             .withColumn("ts", F.timestamp_micros("_order")))
    chosen = books(bids.join(found.select("ticker", "ts").distinct(), ["ticker", "ts"], "left_semi"))
    probes = horizon_probes(markets, require_sync=False).select("ticker", "close_time", "interval", "_h", "outcome")
    spread, mid = F.col("yes_ask") - F.col("yes_bid"), (F.col("yes_ask") + F.col("yes_bid")) / 200.0
    balance = (F.col("yes_depth") - F.col("no_depth")) / (F.col("yes_depth") + F.col("no_depth"))
    return (probes.join(found, ["ticker", "close_time", "_h"]).join(chosen, ["ticker", "ts"])
            .select("interval", "ticker", F.col("ts").alias("snapshot_ts"), "yes_bid", "yes_ask", spread.alias("spread"),
                    mid.alias("mid"), "yes_depth", "no_depth", balance.alias("imbalance"),
                    F.col("outcome").cast("int").alias("outcome")))


def orderbook_outcome_test(markets: DataFrame, features: DataFrame, split: dt.datetime | Column = SPLIT) -> DataFrame:
    """Does the book tell more about the outcome than its mid price alone?

    Per horizon, two logistic models learn from markets that close before ``split``: one from the
    log-odds of the mid price, one also from imbalance and spread. Both are scored on the others.
    """
    closes = markets.select("ticker", "close_time").distinct()
    rows = (features.where((F.col("mid") > 0) & (F.col("mid") < 1)).join(closes, "ticker")
            .select("interval", "outcome", "imbalance", F.col("spread").cast("double").alias("spread"),
                    F.log(F.col("mid") / (1 - F.col("mid"))).alias("odds"),
                    (F.col("close_time") < as_column(split)).alias("train")).checkpoint())
    train, models = rows.where("train"), {"price": ["odds"], "book": ["odds", "imbalance", "spread"]}
    fits = {name: fit_logistic(train, "interval", columns, "outcome") for name, columns in models.items()}
    errors = [F.avg(F.when(~F.col("train"), F.pow(probability(linear(fits[name], "interval", columns)) - F.col("outcome"), 2)))
              .alias(f"brier_{name}") for name, columns in models.items()]
    weights = [F.coalesce(fits["book"].weight("interval", i), F.lit(0.0)).alias(name)
               for i, name in ((2, "imbalance_weight"), (3, "spread_weight"))]
    return (rows.groupBy("interval").agg(F.count_if("train").alias("n_train"), F.count_if(~F.col("train")).alias("n_test"), *errors)
            .select("interval", "n_train", "n_test", *weights, "brier_price", "brier_book"))
