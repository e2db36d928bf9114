"""Recalibration fits: isotonic against brute force, logistic against the likelihood."""

from __future__ import annotations

import os

import numpy as np
import pytest

from eventcast.operators.calibration import fit_logistic, pool_adjacent_violators
from eventcast.plans import reports
from tests.conftest import data_root


def brute_isotonic(y, w):
    """Min-max formula: g_i = max_{a<=i} min_{b>=i} weighted mean of y[a..b]."""
    n = len(y)
    out = []
    for i in range(n):
        best = -np.inf
        for a in range(i + 1):
            worst = np.inf
            for b in range(i, n):
                worst = min(worst, np.dot(y[a:b + 1], w[a:b + 1]) / w[a:b + 1].sum())
            best = max(best, worst)
        out.append(best)
    return np.array(out)


@pytest.mark.parametrize("seed", range(5))
def test_pool_adjacent_violators_equals_brute_force(seed):
    rng = np.random.default_rng(seed)
    y = rng.random(12)
    w = rng.integers(1, 5, 12).astype(float)
    np.testing.assert_allclose(pool_adjacent_violators(y, w), brute_isotonic(y, w), atol=1e-12)


def test_logistic_fit_zeroes_the_score_and_flags_separation():
    x = np.array([-2.0, -1.0, 0.0, 1.0, 2.0])
    n = np.array([10.0, 10.0, 10.0, 10.0, 10.0])
    y = np.array([1.0, 3.0, 5.0, 6.0, 9.0])
    a, b = fit_logistic(x, n, y)
    p = 1 / (1 + np.exp(-(a + b * x)))
    assert abs(np.sum(y - n * p)) < 1e-8 and abs(np.sum((y - n * p) * x)) < 1e-8
    assert fit_logistic(x, n, np.zeros(5)) is None                      # one outcome only
    assert fit_logistic(np.ones(5), n, y) is None                       # one distinct forecast
    assert fit_logistic(x, n, np.array([0.0, 0.0, 0.0, 10.0, 10.0])) is None   # separable


def test_isotonic_report_is_monotone_and_never_worse_than_raw(spark):
    root = os.path.join(data_root(), "sf0.01")
    iso = reports.isotonic_calibration(spark, root).toPandas()
    raw = {r.interval: r.brier_score for r in reports.brier_by_horizon(spark, root).collect()}
    for interval, g in iso.groupby("interval"):
        g = g.sort_values("forecast")
        assert np.all(np.diff(g["calibrated"].to_numpy()) >= -1e-12)
        assert g["calibrated"].between(0, 1).all()
        n = g["n_markets"].to_numpy()
        yes = g["yes_rate"].to_numpy() * n
        cal = g["calibrated"].to_numpy()
        mse = (yes * (1 - cal) ** 2 + (n - yes) * cal ** 2).sum() / n.sum()
        assert mse <= raw[interval] + 1e-12


def test_logistic_report_has_one_row_per_scored_horizon(spark):
    root = os.path.join(data_root(), "sf0.01")
    fit = {r.interval: r for r in reports.logistic_recalibration(spark, root).collect()}
    raw = {r.interval: r for r in reports.brier_by_horizon(spark, root).collect()}
    assert set(fit) == set(raw)
    for k, r in fit.items():
        assert r.n_markets == raw[k].n_markets
        if r.a is not None:
            assert 0 <= r.brier_calibrated <= 1 and r.log_loss > 0


def test_logistic_fit_is_found_whenever_it_exists():
    rng = np.random.default_rng(3)
    for _ in range(2_000):
        x = np.sort(rng.normal(0, 2, rng.integers(2, 8)))
        n = rng.integers(1, 6, len(x)).astype(float)
        n_yes = np.floor(rng.random(len(x)) * (n + 1))
        yes, no = x[n_yes > 0], x[n_yes < n]
        exists = len(yes) and len(no) and yes.min() < no.max() and no.min() < yes.max()
        fit = fit_logistic(x, n, n_yes)
        assert (fit is not None) == bool(exists)
        if fit:
            miss = n_yes - n / (1 + np.exp(-(fit[0] + fit[1] * x)))
            assert abs(miss.sum()) < 1e-4 and abs((miss * x).sum()) < 1e-4
