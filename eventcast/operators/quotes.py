"""What resting orders say about trading: sure profits over exclusive markets, and the cost of taking.

Both follow a market's best prices from snapshot to snapshot. All sums are of whole numbers, so
results do not depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.operators.asof import asof_latest
from eventcast.operators.orderbook import resting_bids
from eventcast.operators.running import running_total
from eventcast.operators.search import one_row_per_event
from eventcast.operators.trades import distinct_trades

PAYOUT = 100  # cents paid for the one market of an exclusive event that can win


def _best(side: str) -> Column:
    return F.max(F.when(F.col("side") == side, F.col("price")))


def _just_before(ts: str) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - 1)


def _backwards(ts: str) -> Column:
    """Time running the other way, in which the next moment is the latest one so far."""
    return F.timestamp_micros(-F.unix_micros(ts))


def exclusive_event_arbitrage(markets: DataFrame, events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stretches of time in which the bids on an event's exclusive markets added up to more than the payout.

    Whoever sold to all these bids could not lose, fees aside. A market bids nothing before its first
    snapshot, while nobody bids for *yes*, and from its close on. Changes at one moment take effect
    together. Returns ``event_ticker``, ``start_ts``, ``end_ts`` and ``peak_sum`` in cents.
    """
    exclusive = one_row_per_event(events).where("mutually_exclusive").select("event_ticker")
    members = (markets.where(F.col("close_time").isNotNull()).join(exclusive, "event_ticker", "left_semi")
               .select("event_ticker", "ticker", "close_time"))
    quoted = (resting_bids(snapshots).join(members, "ticker").where(F.col("ts") < F.col("close_time"))
              .groupBy("event_ticker", "ticker", "ts").agg(F.coalesce(_best("yes"), F.lit(0)).alias("bid")))
    closed = members.select("event_ticker", "ticker", F.col("close_time").alias("ts"), F.lit(0).alias("bid"))
    bids = quoted.unionByName(closed).checkpoint()  # read for both sides of the match below
    moves = (asof_latest(bids, bids, "ticker", _just_before("ts"), F.col("ts"), {"before": (F.col("bid"), None)})
             .groupBy("event_ticker", "ts").agg(F.sum(F.col("bid") - F.coalesce("before", F.lit(0))).alias("change"))
             .where("change <> 0"))
    total, before = F.col("bid_sum"), F.col("bid_sum") - F.col("change")
    # Only the moments of a stretch and the one that ends it are needed from here on.
    above = (running_total(moves, "event_ticker", "ts", "change", "bid_sum").where(F.greatest(total, before) > PAYOUT)
             .select("event_ticker", "ts", "bid_sum", (before <= PAYOUT).cast("int").alias("opens")))
    return (running_total(above, "event_ticker", "ts", "opens", "stretch").groupBy("event_ticker", "stretch")
            .agg(F.min("ts").alias("start_ts"), F.min(F.when(total <= PAYOUT, F.col("ts"))).alias("end_ts"),
                 F.max("bid_sum").alias("peak_sum"))
            .drop("stretch"))


def trading_costs(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What takers of each market paid over the mid price, in cents per contract.

    ``paid`` is the distance from the mid price before the trade, ``impact`` how far the mid price then
    moved in the taker's direction, and ``kept`` the rest, which makers earned. Only trades with a
    two-sided snapshot both earlier and later count.
    """
    used = (distinct_trades(trades)
            .where(F.col("price").isNotNull() & (F.col("quantity") > 0) & F.col("taker_side").isin("yes", "no"))
            .select("ticker", "ts", "price", "quantity", F.when(F.col("taker_side") == "yes", 1).otherwise(-1).alias("sign")))
    # Twice the mid price is a whole number of cents.
    mids = (resting_bids(snapshots).groupBy("ticker", "ts").agg((_best("yes") + 100 - _best("no")).alias("mid2"))
            .where(F.col("mid2").isNotNull()).checkpoint())
    value = (F.col("mid2"), None)
    matched = asof_latest(used, mids, "ticker", _just_before("ts"), F.col("ts"), {"before": value})
    matched = asof_latest(matched.where(F.col("before").isNotNull()), mids, "ticker",
                          F.timestamp_micros(-F.unix_micros("ts") - 1), _backwards("ts"), {"after": value})
    signed = F.col("sign") * F.col("quantity")
    sums = (matched.where(F.col("after").isNotNull()).groupBy("ticker")
            .agg(F.count("*").alias("n_trades"), F.sum("quantity").alias("contracts"),
                 F.sum(signed * (2 * F.col("price") - F.col("before"))).alias("paid2"),
                 F.sum(signed * (F.col("after") - F.col("before"))).alias("impact2")))
    each = {name: twice / (2.0 * F.col("contracts")) for name, twice in
            (("paid", F.col("paid2")), ("impact", F.col("impact2")), ("kept", F.col("paid2") - F.col("impact2")))}
    return sums.select("ticker", "n_trades", "contracts", *[v.alias(n) for n, v in each.items()])
