"""Recalibration fits of candle forecasts per horizon: isotonic and two-parameter logistic.

Both fits see only sufficient statistics. Pairs are first aggregated in Spark to
one row per horizon and price in cents (count and yes count), so each horizon's
fit receives at most one row per distinct price, however many markets there
are. The fits themselves are small numeric loops run per horizon with
``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.operators import forecasts as fc

CLAMP = (0.005, 0.995)

# The per-horizon fits run in Python workers; ship this module's code with them
# so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def price_counts(markets: DataFrame, candles: DataFrame) -> DataFrame:
    """``(interval, _h, price_close, n, n_yes)`` over the flagship pairs."""
    return (fc.forecast_pairs(markets, candles, "latest")
            .groupBy("interval", "_h", "price_close")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("outcome").cast("long").alias("n_yes")))


def pool_adjacent_violators(y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weighted least-squares non-decreasing fit of ``y`` (already in x order)."""
    means, weights, sizes = [], [], []
    for yi, wi in zip(y.astype(float), w.astype(float)):
        means.append(yi)
        weights.append(wi)
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            m2, w2, s2 = means.pop(), weights.pop(), sizes.pop()
            m1, w1, s1 = means.pop(), weights.pop(), sizes.pop()
            wt = w1 + w2
            means.append((m1 * w1 + m2 * w2) / wt)
            weights.append(wt)
            sizes.append(s1 + s2)
    return np.repeat(np.array(means), np.array(sizes))


def _isotonic_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("price_close")
    rate = pdf["n_yes"].to_numpy(float) / pdf["n"].to_numpy(float)
    fit = pool_adjacent_violators(rate, pdf["n"].to_numpy(float))
    return pd.DataFrame({
        "interval": pdf["interval"].to_numpy(),
        "_h": pdf["_h"].to_numpy(),
        "forecast": pdf["price_close"].to_numpy(float) / 100.0,
        "n_markets": pdf["n"].to_numpy(np.int64),
        "yes_rate": rate,
        "calibrated": np.clip(fit, 0.0, 1.0),
    })


def isotonic_calibration(markets: DataFrame, candles: DataFrame) -> DataFrame:
    """Per horizon and distinct forecast: the non-decreasing map from forecast to
    outcome probability with the least squared error over the pairs."""
    schema = ("interval string, _h int, forecast double, n_markets long, yes_rate double, "
              "calibrated double")
    return (price_counts(markets, candles).groupBy("interval", "_h")
            .applyInPandas(_isotonic_group, schema)
            .orderBy("_h", "forecast")
            .select("interval", "forecast", "n_markets", "yes_rate", "calibrated"))


def _logit(f: np.ndarray) -> np.ndarray:
    f = np.clip(f, *CLAMP)
    return np.log(f / (1.0 - f))


def fit_logistic(x: np.ndarray, n: np.ndarray, n_yes: np.ndarray):
    """Maximum-likelihood ``(a, b)`` of ``p = 1 / (1 + exp(-(a + b x)))`` on grouped
    counts, or ``None`` when the maximum does not exist (one outcome only, one
    distinct ``x``, or (quasi-)separable data)."""
    yes, no = n_yes > 0, (n - n_yes) > 0
    if not yes.any() or not no.any() or len(np.unique(x)) < 2:
        return None
    # In one dimension the maximum exists exactly when the outcomes overlap.
    if x[yes].min() >= x[no].max() or x[no].min() >= x[yes].max():
        return None
    design = np.stack([np.ones_like(x), x], 1)

    def loss(at: np.ndarray) -> float:
        z = design @ at
        return float(np.sum(n * np.logaddexp(0.0, z) - n_yes * z))

    # The loss is convex: Newton steps, halved until they lower it, reach its minimum from anywhere.
    fit = np.zeros(2)
    for _ in range(200):
        p = 1.0 / (1.0 + np.exp(-design @ fit))
        slope = design.T @ (n_yes - n * p)
        if np.max(np.abs(slope)) < 1e-9 * n.sum():
            return float(fit[0]), float(fit[1])
        step = np.linalg.lstsq(design.T @ (design * (n * p * (1.0 - p))[:, None]), slope, rcond=None)[0]
        before = loss(fit)
        while loss(fit + step) > before and np.max(np.abs(step)) > 1e-12:
            step = step / 2
        if np.max(np.abs(step)) <= 1e-12:
            return float(fit[0]), float(fit[1])
        fit = fit + step
    return None


def _logistic_group(pdf: pd.DataFrame) -> pd.DataFrame:
    x = _logit(pdf["price_close"].to_numpy(float) / 100.0)
    n = pdf["n"].to_numpy(float)
    n_yes = pdf["n_yes"].to_numpy(float)
    total = int(n.sum())
    fit = fit_logistic(x, n, n_yes)
    row = {"interval": pdf["interval"].iloc[0], "_h": int(pdf["_h"].iloc[0]), "n_markets": total,
           "a": None, "b": None, "log_loss": None, "brier_calibrated": None}
    if fit is not None:
        a, b = fit
        p = 1.0 / (1.0 + np.exp(-(a + b * x)))
        n_no = n - n_yes
        ll = -(n_yes * np.log(p) + n_no * np.log1p(-p)).sum() / total
        brier = (n_yes * (p - 1.0) ** 2 + n_no * p ** 2).sum() / total
        row.update(a=float(a), b=float(b), log_loss=float(ll), brier_calibrated=float(brier))
    return pd.DataFrame([row])


def logistic_recalibration(markets: DataFrame, candles: DataFrame) -> DataFrame:
    """Per horizon, the logistic recalibration fit, its log loss and Brier score."""
    schema = ("interval string, _h int, n_markets long, a double, b double, log_loss double, "
              "brier_calibrated double")
    return (price_counts(markets, candles).groupBy("interval", "_h")
            .applyInPandas(_logistic_group, schema)
            .orderBy("_h").drop("_h"))
