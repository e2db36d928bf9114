"""The market history, loaded at once, in parts and with late pages. All pages are made up."""

from __future__ import annotations

import json

from eventcast.plans.history import market_history
from eventcast.schemas import MARKET_PAGES
from tests.helpers import market_row, markets_df, ts

LISTED = {"event_ticker": "E1", "market_type": "binary", "created_time": "2024-02-01T00:00:00Z",
          "open_time": "2024-02-01T00:00:00Z", "status": "finalized", "volume": 10, "volume_fp": "10.00",
          "open_interest": 5, "open_interest_fp": "5.00"}


def page(number: int, hour: int, *objects: dict):
    return (number, 1, number, ts(f"2024-03-01 {hour:02}:00"), "", json.dumps({"markets": [LISTED | o for o in objects]}))


def test_late_and_repeated_pages_give_one_history(spark, tmp_path):
    pages = [page(1, 1, {"ticker": "A"}, {"ticker": "B"}),                       # A as stored: no new version
             page(2, 2, {"ticker": "A", "result": "yes", "volume": 11}),
             page(3, 3, {"ticker": "A"}, {"ticker": "C", "status": None}),       # back to earlier values; C is rejected
             page(4, 3, {"ticker": "A", "result": "no"}),                        # same fetch, later page
             (5, 1, 5, ts("2024-03-01 04:00"), "", "{")]
    markets_df(spark, [market_row("A"), market_row("D")]).write.parquet(f"{tmp_path}/markets.parquet")
    found = []
    for step in ([0, 3], [2, 4], [1], []):
        if step:
            (spark.createDataFrame([pages[i] for i in step], MARKET_PAGES).coalesce(1)
             .write.mode("append").parquet(f"{tmp_path}/market_pages.parquet"))
        found = market_history(spark, str(tmp_path), f"{tmp_path}/parts").collect()
    whole = market_history(spark, str(tmp_path), f"{tmp_path}/whole").collect()
    assert sorted(found, key=lambda r: (r.ticker, r.version)) == sorted(whole, key=lambda r: (r.ticker, r.version))
    hour = {None: None} | {h: ts(f"2024-03-01 {h:02}:00").replace(tzinfo=None) for h in range(5)}
    assert {(r.ticker, r.version, r.valid_from, r.valid_to, tuple(r.changed), r.result) for r in whole} == {
        ("A", 1, None, hour[2], (), None), ("A", 2, hour[2], hour[3], ("result", "volume"), "yes"),
        ("A", 3, hour[3], None, ("result", "volume"), "no"), ("B", 1, hour[1], None, (), None), ("D", 1, None, None, (), None)}
    assert spark.read.parquet(f"{tmp_path}/parts/executions").count() == 3
    assert [r.failed_field for r in spark.read.parquet(f"{tmp_path}/parts/quarantine/objects").collect()] == ["status"]
    assert spark.read.parquet(f"{tmp_path}/parts/quarantine/pages").count() == 1
