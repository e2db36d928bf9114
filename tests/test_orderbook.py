"""Order books at horizons and the test of their worth, on hand cases. All rows are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventcast.operators.logistic import fit_logistic
from eventcast.operators.orderbook import orderbook_outcome_test, orderbook_snapshot_features
from tests.helpers import market_row, markets_df, ts

LEVELS = "market_ticker string, ts timestamp, side string, price int, quantity long"


def test_latest_book_with_copies_one_sided_and_empty_levels(spark):
    markets = markets_df(spark, [market_row("A", result="yes", close_time=ts("2024-03-01 12:00")),
                                 market_row("B", result="no", close_time=ts("2024-03-01 12:00")),
                                 market_row("C", close_time=ts("2024-03-01 12:00"))])
    early, cut, late = ts("2024-03-01 10:00"), ts("2024-03-01 11:45"), ts("2024-03-01 11:46")
    rows = [("A", early, "yes", 40, 5), ("A", early, "yes", 38, 2), ("A", early, "no", 55, 3), ("A", early, "no", 55, 3),
            ("A", cut, "yes", 50, 10), ("A", cut, "yes", 50, 10), ("A", cut, "no", 60, 0), ("A", late, "no", 1, 1),
            ("A", cut, "Yes", 99, 9), ("B", late, "yes", 5, 1), ("C", early, "yes", 5, 1)]
    found = {(r.interval, r.ticker): r for r in orderbook_snapshot_features(markets, spark.createDataFrame(rows, LEVELS)).collect()}
    assert set(found) == {(h, "A") for h in ("15m", "30m", "1h", "2h")}
    one_sided, both = found["15m", "A"], found["2h", "A"]
    assert (one_sided.snapshot_ts, one_sided.yes_bid, one_sided.yes_ask, one_sided.mid) == (cut.replace(tzinfo=None), 50, None, None)
    assert (one_sided.yes_depth, one_sided.no_depth, one_sided.imbalance) == (10, 0, 1.0)
    assert (both.yes_bid, both.yes_ask, both.spread, both.mid) == (40, 45, 5, 0.425)
    assert (both.yes_depth, both.no_depth, both.imbalance, both.outcome) == (7, 3, 0.4, 1)


def plain_fit(x, y):
    """Newton's method with a small step, long enough to converge."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(2000):
        p = 1 / (1 + np.exp(-x @ w))
        w += 0.3 * np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (y - p) - w)
    return w


def test_weights_equal_those_of_a_local_fit(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(0, 1, (300, 2)) * [1, 30]
    y = (rng.random(300) < 1 / (1 + np.exp(-x[:, 0] + 0.05 * x[:, 1]))).astype(int)
    y[200:] = 1  # a group that any large weight would separate
    rows = [("b" if i >= 200 else "a", float(p), float(q), int(o)) for i, ((p, q), o) in enumerate(zip(x, y))]
    fit = fit_logistic(spark.createDataFrame(rows, "g string, p double, q double, y int"), "g", ["p", "q"], "y")
    for group, part in (("a", slice(0, 200)), ("b", slice(200, 300))):
        assert np.allclose(fit.weights[group], plain_fit(x[part], y[part]), atol=1e-7)


def test_outcome_test_without_training_or_test_rows(spark):
    markets = markets_df(spark, [market_row(t, result="yes", close_time=ts(c)) for t, c in
                                 (("A", "2024-03-01 12:00"), ("B", "2024-05-01 12:00"))])
    columns = "interval string, ticker string, mid double, imbalance double, spread int, outcome int"
    features = spark.createDataFrame([("1h", "A", 0.5, 0.1, 2, 1), ("2h", "B", 0.8, 0.1, 2, 1), ("4h", "B", 1.0, 0.1, 2, 1)], columns)
    found = {r.interval: r for r in orderbook_outcome_test(markets, features).collect()}
    assert (found["1h"].n_train, found["1h"].n_test, found["1h"].brier_price) == (1, 0, None)
    assert (found["2h"].n_train, found["2h"].imbalance_weight, found["2h"].brier_book) == (0, 0.0, 0.25)
    assert set(found) == {"1h", "2h"}
    assert orderbook_outcome_test(markets, features.where(F.lit(False))).count() == 0
