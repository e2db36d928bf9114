"""Text columns of Arrow batches as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at once, in bytes: keeps the arrays derived from them small. A longer text is
# a chunk of its own, never cut.
CHUNK_BYTES = 2 << 20


def chunks(batches: Iterator[pa.RecordBatch], text: int = 1,
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows whose column ``text`` holds about ``size`` bytes."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each starts and ends."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:stop]`` for each pair of bounds; zero where they are equal."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "bui"
                                           else np.float64)])
    return total[stops] - total[starts]


_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: int, size: int) -> np.ndarray:
    """At least ``size`` powers of ``base`` modulo 2 ** 64."""
    if len(_powers[name]) < size:
        size = 1 << size.bit_length()
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, and where each text's words start and stop.

    Words are runs of letters, digits and non-ASCII characters. All words of all texts are
    hashed in a few passes over the bytes: the hash is a polynomial in the word's bytes, read
    off a running sum.
    """
    data, offsets = flat(pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), "", " "))
    inside = np.concatenate([[False], _WORD_BYTE[data]]).view(np.int8)
    edges = np.diff(inside)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    total = np.cumsum(data * _power("up", _BASE, len(data))[:len(data)], dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), total])
    hashes = (total[stops] - total[starts]) * _power("down", pow(_BASE, -1, 1 << 64), len(data) + 1)[starts]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    bounds = np.searchsorted(starts, offsets)
    return hashes ^ hashes >> np.uint64(32), bounds[:-1], bounds[1:]


def blank_separated(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of all texts, and where each text's words start and stop.

    Words are runs of anything but the ASCII blanks space and ``\\t\\n\\v\\f\\r``; a null text has none.
    """
    found = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = found.flatten()
    # Blanks at either end of a text leave an empty word there.
    real = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(False))])
    bounds = before[found.offsets.to_numpy() - found.offsets[0].as_py()]
    return words.filter(real), bounds[:-1], bounds[1:]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
