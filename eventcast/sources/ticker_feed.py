"""The all-market ticker channel as landed raw messages, parsed into quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.functions.json import json_object, string, whole

VALUE_TYPES = {"price": "int", "yes_bid": "int", "yes_ask": "int", "volume": "long", "open_interest": "long", "ts": "long"}
QUOTE_COLUMNS = ["received_at", "conn_id", "seq", "market_ticker", "price", "yes_bid", "yes_ask",
                 "volume", "open_interest", "ts"]


def ticker_quotes(messages: DataFrame) -> DataFrame:
    """One row per landed message of type ``ticker``; replays stay separate rows.

    A value of the wrong type is NULL; the rest of its message stays.
    """
    message = F.col("_j")
    return (messages.withColumn("_j", json_object("value")).where(string(message, "$.type") == F.lit("ticker"))
            .select("received_at", "conn_id", whole(message, "$.seq", "long").alias("seq"),
                    string(message, "$.msg.market_ticker").alias("market_ticker"),
                    *[whole(message, f"$.msg.{c}", kind).alias(c) for c, kind in VALUE_TYPES.items()])
            .withColumn("ts", F.timestamp_seconds("ts")))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Landed messages that are not valid JSON objects."""
    return messages.where(json_object("value").isNull()).select("received_at", "conn_id", "value")
