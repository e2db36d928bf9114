"""Byte-level BPE encoding and decoding with a table of last tokens.

BPE has a property that turns encoding into dynamic programming: for each prefix of a byte
string, exactly one token can come last in the prefix's encoding. Storing that token for every
prefix gives the encoding of all prefixes at once. Appending bytes only adds entries, and an
edit changes entries only until the old and new tables agree again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from eventcast.llm.arrow_text import chunks

# How texts are split before encoding; published with the vocabulary.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
ALWAYS = 1 << 62


class Vocabulary:
    """Tokens by rank, and which of them can follow one another in an encoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._automaton = ahocorasick.Automaton()
        self._edges: dict[int, tuple[list, list] | None] = {}
        self._follows: dict[tuple[int, int], bool] = {}

    def matches(self, data: bytes) -> Iterator[tuple[int, tuple[int, int]]]:
        """Where a token ends in ``data``, with its rank and length."""
        if not len(self._automaton):
            for token, rank in self.ranks.items():
                if self.edges(rank):
                    self._automaton.add_word(token.decode("latin-1"), (rank, len(token)))
            self._automaton.make_automaton()
        return self._automaton.iter(data.decode("latin-1"))

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """Read a rank file: a base64 token, a space and its rank in each line."""
        return cls({base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines.splitlines()) if token})

    def _merge(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes ``token``, or more parts if no merge does."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, ALWAYS), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == ALWAYS:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edges(self, rank: int) -> tuple[list, list] | None:
        """What lies at the left and right edge of a token while it is being merged.

        Each entry is a token with the rank at which it appears and the one at which it is
        merged away. None for a token that merging its own bytes never yields.
        """
        if rank not in self._edges:
            token, found = self.tokens[rank], None
            if len(token) == 1:
                found = [(token, -1, ALWAYS)], [(token, -1, ALWAYS)]
            elif len(parts := self._merge(token)) == 2:
                inner = [self.edges(self.ranks[p]) for p in parts]
                if all(inner):
                    own = [(token, rank, ALWAYS)]
                    found = tuple(own + [(t, born, min(gone, rank)) for t, born, gone in inner[s][s]]
                                  for s in (0, 1))
            self._edges[rank] = found
        return self._edges[rank]

    def follows(self, left: int, right: int) -> bool:
        """Does the encoding of both tokens' bytes keep them apart?"""
        known = self._follows.get((left, right))
        if known is None:
            known = self._follows[left, right] = not any(
                (rank := self.ranks.get(a + b)) is not None
                # The pair would merge once both exist; of equal ranks the leftmost goes first.
                and (at := max(rank, a_born, b_born)) < a_gone and at <= b_gone
                for a, a_born, a_gone in self.edges(left)[1]
                for b, b_born, b_gone in self.edges(right)[0])
            if len(self._follows) > 200_000:
                self._follows.clear()
        return known


class PrefixTable:
    """The encoding of a byte string and of all its prefixes: ``last[i]`` ends that of ``i + 1``."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _extend(self) -> Iterator[int]:
        """Add the missing entries one by one, giving the number of bytes covered after each."""
        first = max(0, len(self.last) - self.vocabulary.longest)
        follows, last = self.vocabulary.follows, self.last
        # Of the tokens that end at a byte, one can follow the encoding of the bytes before it.
        for at, (rank, length) in self.vocabulary.matches(self.data[first:]):
            end = first + at + 1
            if end > len(last) and (end == length or follows(last[end - length - 1], rank)):
                last.append(rank)
                yield end
        if len(last) < len(self.data):
            raise ValueError("the vocabulary lacks a byte of the text")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries so far stay as they are."""
        self.data += more
        for _ in self._extend():
            pass

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; return how many entries it cost.

        An entry depends on the entries and bytes at most one token back. Once as many entries
        in a row as the longest token has bytes come out as before, so do all after them.
        """
        old, self.data = self.last, self.data[:start] + new + self.data[stop:]
        shift, same = len(new) - (stop - start), 0
        self.last = old[:start]
        for end in self._extend():
            behind = end > start + len(new)
            same = same + 1 if behind and self.last[-1] == old[end - 1 - shift] else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - shift:]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        """The encoding: the last token, then that of what stands before it, and so on."""
        found, end = [], len(self.last)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class _Pieces(dict):
    """Encodings of the pieces met so far in this process; it forgets them when it is full."""

    SIZE = 150_000

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= self.SIZE:
            self.clear()
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        found = self[piece] = ((whole,) if whole is not None and self.vocabulary.edges(whole) else
                               tuple(PrefixTable(self.vocabulary, data).tokens()))
        return found


@lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> tuple[_Pieces, pa.Array]:
    vocabulary = Vocabulary.parse(rank_file)
    tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens) + 1)]
    return _Pieces(vocabulary), pa.array(tokens, pa.large_binary())


def encode(text: str, pieces: _Pieces) -> list[int]:
    """Token ids of a text, each piece of the split encoded on its own."""
    return list(chain.from_iterable(map(pieces.__getitem__, SPLIT.findall(text))))


def decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of each row's token ids."""
    starts = ids.offsets.to_numpy()
    values = tokens.take(ids.values)
    at = np.frombuffer(values.buffers()[1], np.int64)[values.offset:][starts]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ids), [None, pa.py_buffer(at.tobytes()), values.buffers()[2]])


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode each row's whole ``text`` and decode it again.

    ``rank_file`` is the path of a vocabulary on the machine that starts the job. Returns
    ``doc_id``, ``token_ids`` (no special tokens) and ``decoded``, the bytes those ids stand
    for. A null or empty text has no tokens.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()
    schema = StructType([docs.schema["doc_id"], StructField("token_ids", ArrayType(IntegerType())),
                         StructField("decoded", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, tokens = _coder(ranks)
        for batch in chunks(batches):
            rows = [encode(t, pieces) for t in pc.fill_null(batch.column(1), "").to_pylist()]
            ids = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, rows)], dtype=np.int32),
                np.fromiter(chain.from_iterable(rows), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, decode(ids, tokens).cast(pa.binary())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
