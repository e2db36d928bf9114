"""The cycle of syncs and scores equals its steps run one after the other, and continues where it stopped."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventcast.operators.forecasts import brier_by_horizon
from eventcast.plans.cycle import sync_and_score
from eventcast.plans.sync import run_candle_load, run_market_sync
from eventcast.sources.tables import TABLES, Tables
from tests.conftest import data_root


def test_cycle_in_two_parts_equals_the_steps_in_turn(spark, tmp_path):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    folder, store = f"{tmp_path}/tables", f"{tmp_path}/store"
    halves = {"market_pages": F.col("page_id") % 2, "candle_responses": F.col("response_id") % 2}
    for name in ("markets", "sync_state", "candlesticks"):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    for part in (0, 1):
        for name, half in halves.items():
            getattr(t, name).where(half == part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        scores = sync_and_score(spark, folder, store).collect()
    again = sync_and_score(spark, folder, store)
    assert again.collect() == scores
    cycles = spark.read.parquet(f"{store}/cycles")
    assert cycles.count() == 2 and cycles.agg(F.sum("pages")).first()[0] == t.market_pages.count()

    markets, state = t.markets, t.sync_state
    for run in (t.market_pages.groupBy("run_id").agg(F.min("fetched_at").alias("a"), F.max("fetched_at").alias("b"))
                .orderBy("a", "run_id").collect()):
        res = run_market_sync(spark, markets, t.market_pages.where(F.col("run_id") == run.run_id), state, run.b,
                              f"{tmp_path}/runs/{run.run_id}")
        if res["markets"]:
            markets, state = (spark.read.schema(TABLES[n]).parquet(res[n]) for n in ("markets", "sync_state"))
    res = run_candle_load(spark, t.candlesticks, markets, t.candle_responses, F.lit("2024-07-01").cast("timestamp"), f"{tmp_path}/load")
    candles = t.candlesticks.unionByName(spark.read.schema(t.candlesticks.schema).parquet(res["candlesticks"]))
    markets = spark.read.schema(t.markets.schema).parquet(res["markets"])
    assert brier_by_horizon(markets, candles).collect() == scores and len(scores) == 11
