"""The whole cycle as one job that continues from its own tables: sync markets, load candles, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.operators.candle_load import one_bar_per_key
from eventcast.operators.forecasts import brier_by_horizon
from eventcast.session import lasting_dir
from eventcast.sources.tables import Tables, not_taken, read_if_any
from eventcast.streaming import sync

CYCLES = "batch long, pages long, responses long, bars long"


def sync_and_score(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Take in all that has landed, then score the resulting tables as the flagship report does.

    Stored tables are the start; what each execution adds goes to ``store``, by default a folder
    named after ``tables_dir`` in the shared one, and the next execution continues from there. Its
    last act is a row in ``store/cycles`` with what it took: an execution that broke off before is
    repeated as a whole, and with nothing new landed nothing is written.
    """
    t = Tables(spark, tables_dir)
    store = store or lasting_dir(spark, "cycle", tables_dir)
    last = read_if_any(spark, f"{store}/cycles", CYCLES).agg(F.max("batch")).first()[0]
    number = 0 if last is None else last + 1
    pages = not_taken(t.market_pages, "page_id", f"{store}/fetched", number)
    responses = not_taken(t.candle_responses, "response_id", f"{store}/answers", number)
    taken = {"pages": pages.count(), "responses": responses.count()}
    if taken["pages"]:
        sync.apply_page_batch(pages, number, store, t.markets, t.sync_state)
    markets = sync.read_markets(spark, store, t.markets)
    if any(taken.values()):
        sync.apply_response_batch(responses, number, store, t.candlesticks, markets, choose=one_bar_per_key)
        bars = sync.appended_candles(spark, store, t.candlesticks).where(F.col("batch") == number).count()
        (spark.createDataFrame([(number, taken["pages"], taken["responses"], bars)], CYCLES).coalesce(1)
         .write.mode("append").parquet(f"{store}/cycles"))
    return brier_by_horizon(sync.read_stamped_markets(spark, store, markets), sync.read_candles(spark, store, t.candlesticks))
