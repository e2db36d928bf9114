"""Do prices make sense together? Sums over exclusive events, horizons compared, and takers' profits.

Everything is summed in whole cents, so results do not depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.operators.forecasts import forecast_pairs, squared_error_cents
from eventcast.operators.search import one_row_per_event
from eventcast.operators.trades import distinct_trades
from eventcast.schemas import HORIZONS


def event_price_coherence(markets: DataFrame, candles: DataFrame, events: DataFrame) -> DataFrame:
    """Per horizon, how far the prices of exclusive markets sum to one, and whether rescaling helps.

    An event counts if at most one of its markets can win, it has at least two, and every one of
    them has a price at that horizon. The score of forecasts divided by their event's sum follows
    from four sums per event, so pairs are not read again.
    """
    exclusive = one_row_per_event(events).where("mutually_exclusive").select("event_ticker")
    sizes = (markets.groupBy("event_ticker").agg(F.count("*").alias("size")).where("size >= 2")
             .join(exclusive, "event_ticker", "left_semi"))
    price, won = F.col("price_close").cast("long"), F.col("outcome").cast("long")
    per_event = (forecast_pairs(markets, candles, "usable", extra=("event_ticker",))
                 .groupBy("event_ticker", "interval", "_h")
                 .agg(F.count("*").alias("n"), F.sum(price).alias("total"), F.sum(price * price).alias("squares"),
                      F.sum(price * won).alias("hits"), F.sum(won).alias("won"))
                 .join(sizes, "event_ticker").where("n = size and total > 0"))
    rescaled = F.sum(F.col("squares") / (F.col("total").cast("double") * F.col("total"))
                     - 2 * F.col("hits") / F.col("total") + F.col("won"))
    raw = F.sum(F.col("squares") - 200 * F.col("hits") + 10_000 * F.col("won"))
    return (per_event.groupBy("interval", "_h")
            .agg(F.count("*").alias("n_events"), F.sum("n").alias("n_markets"),
                 (F.sum("total") / (100.0 * F.count("*"))).alias("mean_price_sum"),
                 (raw / (10_000.0 * F.sum("n"))).alias("brier_raw"), (rescaled / F.sum("n")).alias("brier_rescaled"))
            .orderBy("_h").drop("_h"))


def horizon_accuracy_gain(markets: DataFrame, candles: DataFrame) -> DataFrame:
    """For every two horizons, the change in error over the markets that have a forecast at both.

    The standard error allows for markets of one event moving together: their changes are summed
    before they are squared.
    """
    error = squared_error_cents(F.col("price_close"), F.col("outcome"))
    per_market = (forecast_pairs(markets, candles, "usable", extra=("event_ticker",))
                  .groupBy("ticker", "event_ticker")
                  .agg(F.map_from_entries(F.collect_list(F.struct("_h", error.alias("e")))).alias("errors")))
    # At most one pair for every two of the eleven horizons; those later in the list lie farther out.
    both = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(len(HORIZONS)) for j in range(i)]))
    per_event = (per_market.select("event_ticker", "errors", both.alias("p"))
                 .select("event_ticker", "p.*", F.try_element_at("errors", F.col("p.i")).alias("far_error"),
                         F.try_element_at("errors", F.col("p.j")).alias("near_error"))
                 .where(F.col("far_error").isNotNull() & F.col("near_error").isNotNull())
                 .groupBy("event_ticker", "i", "j")
                 .agg(F.count("*").alias("n"), F.sum("far_error").alias("far_error"), F.sum("near_error").alias("near_error")))
    total = per_event.groupBy("i", "j").agg(
        F.sum("n").alias("n_markets"), F.count("*").alias("n_events"),
        F.sum("far_error").alias("far_total"), F.sum("near_error").alias("near_total"))
    change = (F.col("far_error") - F.col("near_error")
              - F.col("n") * (F.col("far_total") - F.col("near_total")) / F.col("n_markets")) / 10_000.0
    spread = (per_event.join(F.broadcast(total), ["i", "j"]).groupBy("i", "j", *[c for c in total.columns if c not in "ij"])
              .agg(F.sum(change * change).alias("squares")))
    names = F.array(*[F.lit(h[0]) for h in HORIZONS])
    mean = {side: F.col(f"{side}_total") / (10_000.0 * F.col("n_markets")) for side in ("far", "near")}
    return (spread.orderBy("i", "j")
            .select(names[F.col("i")].alias("far"), names[F.col("j")].alias("near"), "n_markets", "n_events",
                    mean["far"].alias("brier_far"), mean["near"].alias("brier_near"),
                    ((F.col("far_total") - F.col("near_total")) / (10_000.0 * F.col("n_markets"))).alias("gain"),
                    F.when(F.col("n_events") > 1, F.sqrt("squares") / F.col("n_markets")).alias("std_error")))


def taker_profit_by_price(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """What takers of either side earned at each price in markets that were resolved."""
    results = markets.where(F.col("result").isin("yes", "no")).select("ticker", "result")
    taken = (distinct_trades(trades).where(F.col("price").isNotNull() & F.col("taker_side").isin("yes", "no"))
             .join(results, "ticker"))
    paid = F.when(F.col("taker_side") == "yes", F.col("price")).otherwise(100 - F.col("price"))
    payment = F.when(F.col("taker_side") == F.col("result"), 100).otherwise(0)
    cost = F.col("contracts") * F.col("price_paid")
    return (taken.select("taker_side", paid.alias("price_paid"), "quantity", (F.col("quantity") * (payment - paid)).alias("profit"))
            .groupBy("taker_side", "price_paid")
            .agg(F.count("*").alias("n_trades"), F.sum("quantity").alias("contracts"), F.sum("profit").alias("profit_cents"))
            .withColumn("return_rate", F.when(cost != 0, F.col("profit_cents") / cost)))
