"""Counting quotient filters over 64-bit fingerprints.

A filter stores the high bits of a fingerprint (the quotient) by position and only the low bits
(the remainder) as a value. Remainders of one quotient form a run, sorted, with a count each.
Nothing is lost: the fingerprints can be read back in order, so filters merge by merging their
sorted remainders, whatever their sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class QuotientFilter:
    quotient_bits: int
    occupied: np.ndarray    # packed bits, one per quotient: does it have a run?
    run_ends: np.ndarray    # packed bits, one per slot: is it the last of its run?
    remainders: np.ndarray  # one per slot
    counts: np.ndarray      # one per slot

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """A filter of the given fingerprints, which may repeat, in any order."""
        order = np.argsort(fingerprints, kind="stable")
        values, first = np.unique(fingerprints[order], return_index=True)
        counts = np.ones(len(order), np.int64) if counts is None else counts[order]
        counts = np.add.reduceat(counts, first) if len(first) else counts
        bits = max(1, int(len(values)).bit_length())
        quotients = (values >> np.uint64(64 - bits)).astype(np.int64)
        occupied = np.zeros(1 << bits, bool)
        occupied[quotients] = True
        ends = np.append(quotients[1:] != quotients[:-1], True)[:len(values)]
        return cls(bits, np.packbits(occupied), np.packbits(ends),
                   values & np.uint64((1 << 64 - bits) - 1), counts)

    def fingerprints(self) -> np.ndarray:
        """The distinct fingerprints in ascending order, one for each count."""
        ends = np.unpackbits(self.run_ends, count=len(self.remainders)).astype(np.int64)
        run = np.cumsum(ends) - ends
        quotients = np.flatnonzero(np.unpackbits(self.occupied))[run].astype(np.uint64)
        return quotients << np.uint64(64 - self.quotient_bits) | self.remainders

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        """One filter with the sum of all counts."""
        return cls.build(np.concatenate([f.fingerprints() for f in filters]),
                         np.concatenate([f.counts for f in filters]))

    def to_bytes(self) -> dict[str, int | bytes]:
        return {"quotient_bits": self.quotient_bits, "occupied": self.occupied.tobytes(),
                "run_ends": self.run_ends.tobytes(), "remainders": self.remainders.tobytes(),
                "counts": self.counts.tobytes()}

    @classmethod
    def from_bytes(cls, quotient_bits: int, occupied: bytes, run_ends: bytes, remainders: bytes,
                   counts: bytes) -> QuotientFilter:
        return cls(quotient_bits, np.frombuffer(occupied, np.uint8),
                   np.frombuffer(run_ends, np.uint8), np.frombuffer(remainders, np.uint64),
                   np.frombuffer(counts, np.int64))
