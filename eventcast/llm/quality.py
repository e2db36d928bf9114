"""Text quality by positive-unlabelled learning.

Only good texts are trusted. They are set against unlabelled web text, whose share of good
texts is estimated, and an additive model is fitted by minimising the non-negative unbiased
risk: what the unlabelled texts cost as bad ones, less what their good part would have cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventcast.llm.arrow_text import chunks, flat, sums, word_hashes

BINS = 16

_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "blank": [32, 9],
          "line": [10], "stop": b".,;:?'\"-()", "shout": b"!", "beyond ASCII": range(128, 256)}
_KIND_OF = np.full(256, len(_KINDS), np.uint8)  # the last kind: all other symbols
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND_OF[list(_bytes)] = _i


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: shares of kinds of characters, and how varied its words are."""
    data, offsets = flat(texts)
    kinds, starts, stops = _KIND_OF[data], offsets[:-1], offsets[1:]
    size = np.maximum(stops - starts, 1)
    shares = [sums(kinds == k, starts, stops) / size for k in range(len(_KINDS) + 1)]
    hashes, first, last = word_hashes(texts)
    words = np.maximum(last - first, 1)
    again = np.append(False, hashes[1:] == hashes[:-1])
    row = np.repeat(np.arange(len(texts)), last - first)
    order = np.lexsort((hashes, row))
    new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(row[order]) != 0))[:len(row)]
    distinct = np.bincount(row[order][new], minlength=len(texts))
    return np.stack([*shares, sums(again, first, last) / words, distinct / words ** 0.9,
                     np.log1p(words), size / words], 1)


@dataclass(frozen=True)
class Scorer:
    """An additive model: each feature falls into a bin, and each bin has a weight."""

    edges: np.ndarray    # features x (BINS - 1)
    weights: np.ndarray  # features x BINS
    bias: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)], 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = self.weights[np.arange(len(self.edges)), self.bins(rows)].sum(1) + self.bias
        return 1 / (1 + np.exp(-total))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones, from the scores of both.

    Above any threshold there are at least as many unlabelled texts as their good part brings
    there. The threshold where that leaves least room gives the share; it is chosen with a
    margin for sampling error, which grows where few good texts are left.
    """
    cuts = np.quantile(good, np.linspace(0, 0.95, 50))
    above = np.array([[np.mean(part >= cut) for cut in cuts] for part in (good, unlabelled)])
    margin = 1 / np.sqrt(len(good)) + 1 / np.sqrt(len(unlabelled))
    best = np.argmin((above[1] + margin) / above[0])
    return float(np.clip(above[1, best] / above[0, best], 0.01, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 400,
        rate: float = 0.05, decay: float = 0.01) -> Scorer:
    """Minimise the non-negative unbiased risk of an additive model by gradient descent.

    Without a ``prior``, two models learn to tell good from unlabelled texts, each on one half,
    and the prior is estimated from their scores of the other half.
    """
    rows = np.concatenate([good, unlabelled])
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    model = Scorer(edges, np.zeros((rows.shape[1], BINS)), 0.0)
    if prior is None:
        halves = [fit(good[i::2], unlabelled[i::2], 0.0, steps, rate, decay) for i in (0, 1)]
        prior = estimate_prior(*(np.concatenate([halves[1 - i].score(part[i::2]) for i in (0, 1)])
                                 for part in (good, unlabelled)))
    offsets = np.arange(rows.shape[1]) * BINS
    known, other = (np.zeros((len(part), rows.shape[1] * BINS + 1), np.float32) for part in (good, unlabelled))
    for matrix, part in ((known, good), (other, unlabelled)):
        np.put_along_axis(matrix, model.bins(part) + offsets, 1, 1)
        matrix[:, -1] = 1
    weights = np.zeros(known.shape[1], np.float32)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-m @ weights)) for m in (known, other))
        as_good = known.T @ (p - 1) / len(p) * (prior or 1.0)
        bad_part = np.log1p(np.exp(other @ weights)).mean() - prior * np.log1p(np.exp(known @ weights)).mean()
        as_bad = other.T @ u / len(u) - prior * (known.T @ p) / len(p)
        # A negative estimate of the risk on bad texts means overfitting: step back instead.
        slope = (as_good + as_bad if bad_part >= 0 else -as_bad) + decay * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    if prior:  # as many unlabelled texts pass as good ones are expected among them
        weights[-1] -= np.quantile(other @ weights, 1 - prior)
    return Scorer(edges, weights[:-1].reshape(-1, BINS).astype(float), float(weights[-1]))


def learn_quality(good: DataFrame, unlabelled: DataFrame, texts: int = 10_000) -> Scorer:
    """Fit a scorer on rows ``(doc_id, text)`` of good and of unlabelled texts.

    About ``texts`` of either are read, chosen by a hash of their id; only their features come
    to the machine that fits the model. With fewer than two texts of a kind there is nothing to
    learn, and every text scores 0.5.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text=0):
            rows = features(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64()))], ["features"])

    samples = []
    for docs in (good, unlabelled):
        share = min(1.0, texts / max(docs.count(), 1))
        picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
        rows = picked.select("text").mapInArrow(describe, "features array<double>").toPandas()["features"]
        samples.append(np.array(rows.tolist()))
    if min(map(len, samples)) < 2:
        size = len(_KINDS) + 5
        return Scorer(np.zeros((size, BINS - 1)), np.zeros((size, BINS)), 0.0)
    return fit(*samples)


def score_quality(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each row's whole ``text``; returns ``doc_id`` and ``score`` (0 to 1, good is high).

    A null text is scored as an empty one.
    """
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = scorer.score(features(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
