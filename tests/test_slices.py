"""Slices that have no exact SQL: approximate buckets and the streaming market sync."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventcast.operators import forecasts as fc
from eventcast.operators import slices as sl
from eventcast.plans.sync import run_market_sync
from eventcast.sources.tables import Tables
from eventcast.streaming import sync as ssync
from eventcast.streaming.common import landed_stream
from tests.conftest import data_root


@pytest.mark.parametrize("k", [1, 3, 4])
def test_approx_buckets_stay_within_the_rank_tolerance(spark, k):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    exact = {(r.bucket, r.interval): r.n_markets
             for r in sl.brier_by_volume_bucket(t.markets, t.candlesticks, k).collect()}
    approx = {(r.bucket, r.interval): r.n_markets
              for r in sl.brier_by_volume_bucket_approx(t.markets, t.candlesticks, k).collect()}
    n = fc.eligible_markets(t.markets).count()
    ties = fc.eligible_markets(t.markets).groupBy("volume").count().agg(F.max("count")).first()[0]
    for key in set(exact) | set(approx):
        assert abs(exact.get(key, 0) - approx.get(key, 0)) <= 0.02 * n + ties
    totals = {}
    for (b, i), v in approx.items():
        totals[i] = totals.get(i, 0) + v
    flagship = {r.interval: r.n_markets for r in fc.brier_by_horizon(t.markets, t.candlesticks).collect()}
    assert totals == flagship


def test_streaming_market_sync_equals_one_sync_per_run(spark):
    root = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, root)
    pages = t.market_pages
    work = tempfile.mkdtemp(prefix="eventcast-msync-")
    markets, state = t.markets, t.sync_state
    runs = (pages.groupBy("run_id").agg(F.min("fetched_at").alias("a"), F.max("fetched_at").alias("b"))
            .orderBy("a", "run_id").collect())
    for i, run in enumerate(runs):
        res = run_market_sync(spark, markets, pages.where(F.col("run_id") == run.run_id), state,
                              run.b, f"{work}/batch/{i}")
        if res["markets"]:
            markets = spark.read.schema(t.markets.schema).parquet(res["markets"])
            state = spark.read.schema(t.sync_state.schema).parquet(res["sync_state"])
    out = f"{work}/stream"
    ssync.sync_markets_stream(landed_stream(spark, root, "market_pages"), out, f"{out}/_ck",
                              t.markets, t.sync_state)
    ssync.sync_markets_stream(landed_stream(spark, root, "market_pages"), out, f"{out}/_ck",
                              t.markets, t.sync_state)
    got = ssync.read_markets(spark, out, t.markets)
    assert sorted(got.collect()) == sorted(markets.collect())
    assert sorted(ssync.read_sync_state(spark, out, t.sync_state).collect()) == sorted(state.collect())
