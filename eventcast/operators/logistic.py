"""Penalised logistic regression per group, with all sums over rows done by Spark.

Each step of Newton's method needs the gradient and curvature of the likelihood, which are sums
over rows. One aggregate gives them for all groups at once, so only a few numbers per group reach
the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fit:
    """Weights of each group, the constant first."""

    weights: dict[str, np.ndarray]

    def weight(self, group: str, i: int) -> Column:
        """The ``i``-th weight of a row's ``group``; NULL for groups without training rows."""
        found = F.lit(None).cast("double")
        for name, values in self.weights.items():
            found = F.when(F.col(group) == name, F.lit(float(values[i]))).otherwise(found)
        return found


def linear(fit: Fit, group: str, columns: Sequence[str]) -> Column:
    terms = [F.lit(1.0), *map(F.col, columns)]
    return sum((F.coalesce(fit.weight(group, i), F.lit(0.0)) * x for i, x in enumerate(terms)), F.lit(0.0))


def probability(z: Column) -> Column:
    return 1 / (1 + F.exp(-z))


def fit_logistic(rows: DataFrame, group: str, columns: Sequence[str], outcome: str, penalty: float = 1.0,
                 tolerance: float = 1e-10, steps: int = 100) -> Fit:
    """Maximise the log-likelihood of ``outcome`` (0 or 1) less half ``penalty`` times the sum of squared weights.

    ``group`` is a text column with few values. The maximum is unique; a step that overshoots it is halved.
    """
    terms = [F.lit(1.0), *map(F.col, columns)]
    size, y = len(terms), F.col(outcome)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    now = {r[0]: np.zeros(size) for r in rows.select(group).distinct().collect()}
    best, value, move, done = dict(now), dict.fromkeys(now, -np.inf), dict.fromkeys(now, np.zeros(size)), set()
    for _ in range(steps):
        if len(done) == len(now):
            break
        z = linear(Fit(now), group, columns)
        p = probability(z)
        # log(1 + exp(z)), written so that large values of z do not overflow.
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z
        sums = (rows.where(~F.col(group).isin(*done)) if done else rows).groupBy(group).agg(
            F.sum(loss).alias("loss"), F.array(*[F.sum((y - p) * x) for x in terms]).alias("slope"),
            F.array(*[F.sum(p * (1 - p) * terms[i] * terms[j]) for i, j in upper]).alias("curve")).collect()
        for r in sums:
            name, w = r[group], now[r[group]]
            found = -r["loss"] - penalty * float(w @ w) / 2
            if found < value[name] - 1e-9 * abs(value[name]):
                move[name] = move[name] / 2
            else:
                best[name], value[name] = w, found
                curve = np.zeros((size, size))
                curve[tuple(zip(*upper))] = r["curve"]
                curve = curve + np.triu(curve, 1).T + penalty * np.eye(size)
                move[name] = np.linalg.solve(curve, np.array(r["slope"]) - penalty * w)
            now[name] = best[name] + move[name]
            if np.abs(move[name]).max() < tolerance:
                done.add(name)
    return Fit(best)
