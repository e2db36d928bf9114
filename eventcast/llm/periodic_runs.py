"""Stretches of a text that repeat the same words over and over, found exactly.

Works on a dictionary of basic factors: for each power of two, every stretch of that many words
gets a name, equal for equal stretches. A text that repeats with period ``p`` brings each stretch
back after exactly ``p`` words, so places whose next equal stretch lies equally far ahead follow
one another and give the run's first word, length and period. Names of doubled length come from
pairs of names, and stretches that never return are left out from then on, so that ordinary text
costs only a few passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventcast.llm.arrow_text import blank_separated, chunks

RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])


def find_runs(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, times: int = 4,
              at_least: int = 6) -> np.ndarray:
    """All runs of the texts that ``words`` (a number for each word) holds between the bounds.

    A run is a stretch with smallest period ``p`` that cannot be extended, of at least
    ``at_least`` words and ``times * p`` words; ``times`` is 3 or more. Returns rows ``start``
    (a position in ``words``), ``length`` and ``period``, by start and period.
    """
    if times < 3:
        raise ValueError("runs of fewer than three periods cannot be told by their next occurrence")
    text = np.repeat(np.arange(len(starts)), stops - starts)
    end = np.repeat(stops, stops - starts)
    at = np.arange(len(words))
    name = text * (int(words.max(initial=0)) + 1) + words
    longest, size, found = int((stops - starts).max(initial=0)), 1, [np.zeros((0, 3), np.int64)]
    # A stretch of ``size`` words returns after exactly one period if that is at most ``size``;
    # periods up to half of it were found with shorter stretches.
    while len(at) and (size // 2 + 1) * times <= longest:
        order = np.argsort(name, kind="stable")
        place, name = at[order], name[order]
        again = name[1:] == name[:-1]
        ahead = np.diff(place)
        near = again & (ahead > size // 2) & (ahead <= size)
        found.append(_progressions(place[:-1][near], ahead[near], size, times, at_least))
        # Only stretches that occur twice can be part of longer ones that do.
        twice = np.append(again, False) | np.append(False, again)
        group = np.cumsum(np.append(True, ~again))[:len(place)]
        names = np.zeros(len(words), np.int64)
        names[place[twice]] = group[twice]
        at = np.sort(place[twice])
        at = at[at + 2 * size <= end[at]]
        at = at[names[at + size] > 0]
        name = names[at] * (len(words) + 1) + names[at + size]
        size *= 2
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _progressions(place: np.ndarray, ahead: np.ndarray, size: int, times: int, at_least: int) -> np.ndarray:
    """Runs from the places whose stretch of ``size`` words returns ``ahead`` words later."""
    order = np.argsort(place)
    place, period = place[order], ahead[order]
    first = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(period) != 0))[:len(place)])
    last = np.append(first[1:], len(place))[:len(first)] - 1
    rows = np.stack([place[first], place[last] - place[first] + size + period[first], period[first]], 1)
    return rows[rows[:, 1] >= np.maximum(at_least, times * rows[:, 2])]


def periodic_runs(docs: DataFrame, times: int = 4, at_least: int = 6) -> DataFrame:
    """The runs of each row's whole ``text``, and the text with each run cut to one period.

    Returns ``doc_id``, ``runs`` (word number of the first word from 0, number of words, period in
    words; by start, then period) and ``collapsed``, the words that are in no run or in the first
    period of all runs that hold them, joined by single spaces. Words are separated by ASCII
    blanks. A null, empty or blank text has no runs and an empty ``collapsed``; repeated rows stay.
    """
    schema = StructType([docs.schema["doc_id"], StructField("runs", ArrayType(RUN)),
                         StructField("collapsed", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, starts, stops = blank_separated(batch.column(1))
            numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = find_runs(numbers, starts, stops, times, at_least)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            bounds = np.concatenate([[0], np.cumsum(kept)])[np.append(starts, len(words))]
            rest = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.filter(pa.array(kept)))
            of = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
            runs[:, 0] -= np.repeat(starts, np.diff(of))
            columns = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], RUN.fieldNames())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(of, pa.int32()), columns),
                 pc.binary_join(rest, " ")], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
