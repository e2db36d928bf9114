"""Ticker channel streams: append every parsed quote, and keep the latest quote per market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventcast.sources.ticker_feed import message_quarantine, ticker_quotes
from eventcast.streaming.common import read_update_log, run_available, write_update_batch

LATEST_COLUMNS = ["market_ticker", "ts", "price", "yes_bid", "yes_ask", "volume", "open_interest",
                  "received_at"]


def ingest_ticker_stream(messages: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append parsed ticker messages to ``out_dir/quotes`` and unparseable ones to
    ``out_dir/quarantine``, each through an exactly-once file sink."""
    run_available(ticker_quotes(messages).writeStream.format("parquet")
                  .option("path", f"{out_dir}/quotes")
                  .option("checkpointLocation", f"{checkpoint_dir}/quotes"))
    run_available(message_quarantine(messages).writeStream.format("parquet")
                  .option("path", f"{out_dir}/quarantine")
                  .option("checkpointLocation", f"{checkpoint_dir}/quarantine"))


def latest_quote_order():
    """Newest ``ts`` wins; ties by earliest receipt, then lowest connection and sequence."""
    return F.struct(F.unix_micros("ts"), -F.unix_micros("received_at"), -F.col("conn_id"),
                    -F.col("seq"))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per market ticker the latest quote (batch or streaming aggregate)."""
    row = F.struct(*[F.col(c) for c in LATEST_COLUMNS[1:]])
    return (quotes.groupBy("market_ticker")
            .agg(F.max_by(row, latest_quote_order()).alias("_q"))
            .select("market_ticker", "_q.*"))


def latest_quotes_stream(messages: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Maintain the latest quote per market in Spark's state store; each micro-batch
    writes the markets it changed to the update log of ``table_dir``."""
    run_available(latest_quotes(ticker_quotes(messages)).writeStream.outputMode("update")
                  .foreachBatch(lambda df, bid: write_update_batch(df, bid, table_dir))
                  .option("checkpointLocation", checkpoint_dir))


LATEST_SCHEMA = T.StructType([
    T.StructField("market_ticker", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.IntegerType()), T.StructField("yes_bid", T.IntegerType()),
    T.StructField("yes_ask", T.IntegerType()), T.StructField("volume", T.LongType()),
    T.StructField("open_interest", T.LongType()), T.StructField("received_at", T.TimestampType()),
])


def read_latest_quotes(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_update_log(spark, table_dir, ["market_ticker"], LATEST_SCHEMA)
