"""Trade streams: a de-duplicated trade table and OHLC bars kept current as trades land."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventcast.functions.times import bar_end
from eventcast.operators.trades import bars_within, distinct_trades
from eventcast.schemas import PERIODS, TRADES
from eventcast.sources.tables import is_missing, read_if_any
from eventcast.streaming.common import read_update_log, run_available, write_update_batch

BAR_KEY = ["ticker", "period_interval", "end_period_ts"]


def _stored_ids(spark: SparkSession, table_dir: str, before_batch: int) -> DataFrame:
    try:
        stored = spark.read.parquet(table_dir)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], "trade_id long")
    return stored.where(F.col("batch") < before_batch).select("trade_id")


def append_new_trades(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """One micro-batch: one row per new ``trade_id`` (earliest copy), written to
    ``batch=<id>``. Ids stored by earlier batches are skipped, so a replayed
    batch rewrites the same rows."""
    spark = batch.sparkSession
    new = distinct_trades(batch).join(_stored_ids(spark, table_dir, batch_id), "trade_id", "left_anti")
    new.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def ingest_trades_stream(trades: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Stream landed trades into a table with one row per ``trade_id``; late rows kept."""
    run_available(trades.writeStream
                  .foreachBatch(lambda df, bid: append_new_trades(df, bid, table_dir))
                  .option("checkpointLocation", checkpoint_dir))


def read_trade_table(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(table_dir).select(*TRADES.fieldNames())
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], TRADES)


COPY = ["trade_id", "landed_at", "ticker", "ts", "price", "quantity"]
LOG = T.StructType([*[TRADES[c] for c in COPY], T.StructField("counts", T.IntegerType()),
                    T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])


def update_bars(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Work out anew every bar that a micro-batch changes, and write it to the update log.

    Of several copies of a trade the earliest landed counts, in whatever order they come. The trade
    log therefore holds what each micro-batch added and, when an earlier copy turns up late, what it
    took back (``counts`` -1). It is stored by day; bars lie within a day, so only the days of
    changed trades are read for them.

    Rows are dealt out by trade or by ticker and day before they are aggregated: few of them
    combine, so aggregating before the shuffle as well would only sort them twice.
    """
    spark = batch.sparkSession
    earlier = read_if_any(spark, f"{table_dir}/trades", LOG).where((F.col("batch") < batch_id) & (F.col("counts") > 0))
    copy = F.struct(*COPY[1:])
    copies = distinct_trades(batch.repartition("trade_id")).select("trade_id", copy.alias("new"))
    # A copy is only ever replaced by an earlier one, so the least of those added is the one that counts.
    known = earlier.select(*COPY).repartition("trade_id").groupBy("trade_id").agg(F.min(copy).alias("old"))
    both = copies.join(known, "trade_id", "left")
    changes = both.where(F.col("old").isNull() | (F.col("new") < F.col("old"))).select("trade_id", F.explode(F.array(
        F.struct(F.col("new").alias("t"), F.lit(1).alias("counts")), F.struct(F.col("old").alias("t"), F.lit(-1).alias("counts")))).alias("c"))
    day = F.to_date(F.timestamp_micros(F.unix_micros(bar_end(F.col("ts"), 1440)) - 1))
    (changes.where("c.t is not null").select("trade_id", "c.t.*", "c.counts").withColumn("day", day)
     .hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{table_dir}/trades/batch={batch_id}"))
    # With the schema given, a micro-batch that changed nothing reads as no rows.
    log = spark.read.schema(LOG).parquet(f"{table_dir}/trades").where(F.col("batch") <= batch_id)
    changed = log.where(F.col("batch") == batch_id)
    days = [r[0] for r in changed.select("day").distinct().collect()]
    held = F.col("n") > 0
    trades = (log.where(F.col("day").isin(days)).join(changed.select("ticker", "day").distinct(), ["ticker", "day"], "left_semi")
              .select("ticker", "day", "trade_id", "ts", "price", "quantity", "counts", (F.col("batch") == batch_id).alias("changed"))
              .repartition("ticker", "day").groupBy("ticker", "day", "trade_id", "ts", "price", "quantity")
              .agg(F.sum("counts").alias("n"), F.max("changed").alias("changed"))
              .withColumns({c: F.when(held, F.col(c)) for c in ("price", "quantity", "n")}))
    bars = bars_within(trades, "day", PERIODS, F.max("changed").alias("changed")).where("changed")
    write_update_batch(bars.select(*BAR_SCHEMA.fieldNames()), batch_id, table_dir)


def trade_bars_stream(trades: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Keep OHLC bars current: each micro-batch writes the bars it changed to the update log."""
    run_available(trades.writeStream
                  .foreachBatch(lambda df, bid: update_bars(df, bid, table_dir))
                  .option("checkpointLocation", checkpoint_dir))


BAR_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("period_interval", T.IntegerType()),
    T.StructField("end_period_ts", T.TimestampType()),
    *[T.StructField(c, T.IntegerType()) for c in ("price_open", "price_high", "price_low", "price_close")],
    T.StructField("volume", T.LongType()), T.StructField("n_trades", T.LongType()),
])


def read_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bars as they are now; one whose trades were all taken back is gone."""
    return read_update_log(spark, table_dir, BAR_KEY, BAR_SCHEMA).where("n_trades > 0")
