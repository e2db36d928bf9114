"""Landed candle API responses: flatten bodies into bars and check request caps.

A response row holds the request (period, window, comma-separated tickers), the
HTTP status and the JSON body
``{"markets": [{"market_ticker": .., "candlesticks": [{"end_period_ts": epoch s,
"price": {"open", "high", "low", "close"}, "volume", "open_interest"}]}]}``.
The body does not repeat the period, so each bar takes it from its request row.
Failed requests (status other than 200) and bodies that are not a JSON object
are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.functions.json import items, json_object, string, whole
from eventcast.schemas import REQUEST_CANDLE_CAP, REQUEST_TICKER_CAP

PRICES = ("open", "high", "low", "close")

FLAT_COLUMNS = ["response_id", "ticker", "period_interval", "end_period_ts", "price_open",
                "price_high", "price_low", "price_close", "volume", "open_interest"]


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body in ``_j`` and ``ok`` = status 200 and parseable."""
    parsed = responses.withColumn("_j", json_object("body"))
    return parsed.withColumn("ok", F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("_j").isNotNull())


def ok_responses(responses: DataFrame) -> DataFrame:
    return parsed_responses(responses).where("ok")


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Failed or unparseable responses with the reason."""
    return (parsed_responses(responses).where(~F.col("ok"))
            .select("response_id", "requested_at", "period_interval", "market_tickers",
                    "http_status",
                    F.when(F.col("http_status") == 200, F.lit("unparseable_body"))
                    .otherwise(F.lit("http_status")).alias("reason")))


def flatten_candle_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per bar of every successful response.

    ``ticker`` is the market entry's ``market_ticker`` as sent, ``period_interval``
    comes from the response row and prices from ``price.open/high/low/close``.
    Whatever is absent or of the wrong type gives NULL there and nowhere else.
    ``keep`` names extra response columns to carry along.
    """
    market, bar = F.col("_m"), F.col("_b")
    return (ok_responses(responses)
            .select("response_id", "period_interval", *keep, F.explode(items(F.col("_j"), "$.markets")).alias("_m"))
            .select("response_id", "period_interval", *keep, string(market, "$.market_ticker").alias("ticker"),
                    F.explode(items(market, "$.candlesticks")).alias("_b"))
            .select("response_id", "ticker", "period_interval",
                    F.timestamp_seconds(whole(bar, "$.end_period_ts", "long")).alias("end_period_ts"),
                    *[whole(bar, f"$.price.{n}", "int").alias(f"price_{n}") for n in PRICES],
                    *[whole(bar, f"$.{n}", "long").alias(n) for n in ("volume", "open_interest")], *keep))


def with_request_group(responses: DataFrame) -> DataFrame:
    """Responses with ``request_group``, a digest that stands for ``market_tickers``.

    The list names up to a hundred markets. Bars that carry the digest instead take little memory
    when they are grouped by request.
    """
    return responses.withColumn("request_group", F.unhex(F.sha2("market_tickers", 256)))


def ticker_list(col: Column) -> Column:
    """Comma-separated tickers as an array; empty text is an empty list."""
    return F.when(col == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(col, ",", -1))


def candle_request_overflow(responses: DataFrame) -> DataFrame:
    """Successful requests with their ticker and candle counts against the exchange caps."""
    n_candles = F.aggregate(
        F.coalesce(items(F.col("_j"), "$.markets"), F.array().cast("array<variant>")), F.lit(0).cast("long"),
        lambda n, market: n + F.coalesce(F.array_size(items(market, "$.candlesticks")), F.lit(0)))
    return (ok_responses(responses)
            .select("response_id", "period_interval",
                    F.size(ticker_list(F.col("market_tickers"))).cast("int").alias("n_tickers"),
                    n_candles.alias("n_candles"))
            .withColumn("over_cap", (F.col("n_tickers") > REQUEST_TICKER_CAP)
                        | (F.col("n_candles") > REQUEST_CANDLE_CAP)))
