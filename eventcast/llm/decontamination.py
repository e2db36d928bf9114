"""Benchmark passages in documents, paraphrases included, by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, and a randomised SVD run on Spark finds the latent
space they span. Overlapping windows of every document are compared with them there by cosine.
Each candidate is then checked on the words themselves: how much of the passage stands in the
window in order, and whether its answer does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventcast.llm.arrow_text import chunks, ragged, word_hashes

WINDOWS = (16, 32, 64)  # words; a passage is compared with the shortest window that can hold it
MIN_WORDS = 8           # shorter benchmark texts only prove a leak along with their answer
SHORT_IN_ORDER = 0.8    # share of such a text's words, with its answer, that have to stand in order

# Characters of scripts that put no spaces between words count as words; their punctuation parts words.
UNSPACED = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
            r"|[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]+")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`word_hashes`, for all scripts."""
    return word_hashes(pc.replace_substring_regex(texts, UNSPACED, r" \1 "))


@dataclass(frozen=True)
class Passages:
    """Benchmark passages: rows of a sparse term matrix, and the words to verify matches with."""

    items: list             # the item each passage belongs to
    words: list[np.ndarray]
    answers: list[np.ndarray]
    short: list[bool]       # whether the answer has to be found as well
    vocabulary: np.ndarray  # sorted hashes of all words

    @classmethod
    def of(cls, ids: list, texts: list[str | None], answers: list[str | None]) -> Passages:
        """Cut texts into equal passages of at most the longest window.

        Without an answer of its own, an item is taken to end with it: its last sentence. A text
        of under ``MIN_WORDS`` words is taken together with its own answer.
        """
        own = [a is not None for a in answers]
        answers = [a if a is not None else re.split(r"[.!?。！？\n]+\s*(?=\w)", t or "")[-1]
                   for t, a in zip(texts, answers)]
        hashes, starts, stops = split_words(pa.array([t or "" for t in texts], pa.string()))
        wanted, a_starts, a_stops = split_words(pa.array(answers, pa.string()))
        rows = []
        for item, i, j, a, b, has in zip(ids, starts, stops, a_starts, a_stops, own):
            short = j - i < MIN_WORDS
            words = np.append(hashes[i:j], wanted[a:b if short and has and j > i else a])
            parts = -(-len(words) // WINDOWS[-1])
            rows += [(item, part, wanted[a:b], short and parts == 1)
                     for part in (np.array_split(words, parts) if parts else ())]
        items, words, answers, short = map(list, zip(*rows)) if rows else ([], [], [], [])
        return cls(items, words, answers, short, np.unique(np.concatenate([np.zeros(0, np.uint64), *words])))


def lookup(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Position of each hash in the sorted ``vocabulary``, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    return np.where(vocabulary[at] == hashes, at, -1)


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each word of ``vocabulary`` stands, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in chunks(batches, text=0):
            hashes, starts, stops = split_words(batch.column(0))
            term = lookup(vocabulary, hashes)
            of = np.repeat(np.arange(batch.num_rows), stops - starts)[term >= 0]
            seen = np.unique(of * len(vocabulary) + term[term >= 0])
            found += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
            rows += batch.num_rows
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(terms, -1)), pa.array(np.append(found[terms], rows))], ["term", "n"])

    counts = (docs.select("text").mapInArrow(count, "term bigint, n bigint")
              .groupBy("term").agg(F.sum("n").alias("n")).toPandas().set_index("term")["n"])
    frequencies = counts.reindex(range(len(vocabulary)), fill_value=0).to_numpy()
    return frequencies, int(counts.get(-1, 0))


def latent_space(passages: DataFrame, weights: np.ndarray, rank: int = 128,
                 rounds: int = 3) -> np.ndarray:
    """The leading right singular vectors (terms x rank) of the TF-IDF matrix of ``passages``.

    ``passages`` has a row for each passage with its ``terms``, repeats included. Randomised
    subspace iteration: every round multiplies the matrix and its transpose with the current
    basis, partition by partition, and Spark adds up the products by blocks of terms.
    """
    size, block = len(weights), 1024
    rank = min(rank, size)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, rank)))[0]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank))
        for batch in batches:
            for terms in batch.column(0):
                terms, n = np.unique(terms.values.to_numpy(), return_counts=True)
                row = n * weights[terms]
                row /= np.linalg.norm(row)
                total[terms] += np.outer(row, row @ basis[terms])
        parts = range(0, size, block)
        yield pa.RecordBatch.from_arrays(
            [pa.array([i // block for i in parts], pa.int32()),
             pa.array([total[i:i + block].tobytes() for i in parts], pa.binary())], ["block", "part"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, float) for part in table["part"].to_pylist())
        return pa.table({"block": table["block"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    for _ in range(rounds):
        product = (passages.mapInArrow(multiply, "block int, part binary").groupBy("block")
                   .applyInArrow(add, "block int, part binary").toPandas().sort_values("block"))
        image = np.frombuffer(b"".join(product.part), float).reshape(size, rank)
        values, turn = np.linalg.eigh(basis.T @ image)  # squared singular values so far
        basis = np.linalg.qr(image @ turn[:, ::-1])[0]
    return basis


def common_in_order(words: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table at a time in one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(words)) - 1
    for word in text.tolist():
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & full
    return len(words) - row.bit_count()


@dataclass(frozen=True)
class Signatures:
    """Tells where passages may stand, without ever passing over a place where one does.

    If a passage may lack ``k`` of its words, any place that holds it has ``hits`` of its ``k +
    hits`` rarest words, whatever surrounds them.
    """

    first: np.ndarray     # where each term's passages start in ``passages``, and the end
    passages: np.ndarray
    hits: np.ndarray      # by passage

    @classmethod
    def of(cls, terms: list[np.ndarray], needed: list[int], weights: np.ndarray) -> Signatures:
        """For passages of which ``needed`` words have to stand in a text."""
        hits = np.array([-(-n // 3) for n in needed])
        rarest = [np.unique(t[np.argsort(-weights[t], kind="stable")][:len(t) - n + h])
                  for t, n, h in zip(terms, needed, hits)]
        term, passage = np.concatenate(rarest), np.repeat(np.arange(len(terms)), list(map(len, rarest)))
        return cls(np.searchsorted(np.sort(term), np.arange(len(weights) + 1)),
                   passage[np.argsort(term, kind="stable")], hits)

    def places(self, term: np.ndarray, held: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The passages among ``held`` with enough hits within ``reach`` words, and the first and last hit."""
        at = np.flatnonzero(term >= 0)
        n = self.first[term[at] + 1] - self.first[term[at]]
        entry = np.arange(n.sum()) + np.repeat(self.first[term[at]] - np.cumsum(n) + n, n)
        at, passage = np.repeat(at, n), self.passages[entry]
        wanted = np.isin(np.arange(len(self.hits)), held)[passage]
        passage, at = np.divmod(np.sort(passage[wanted] * len(term) + at[wanted]), max(len(term), 1))
        last = np.arange(len(at)) + self.hits[passage] - 1
        start = np.flatnonzero(last < len(at))
        last = last[start]
        near = (passage[last] == passage[start]) & (at[last] - at[start] < reach)
        return passage[start[near]], at[start[near]], at[last[near]]


@dataclass(frozen=True)
class SharedWords:
    """Tells how many words of a passage a place can hold at most, in whatever order.

    Every word of a passage has a bit. The bits of a word in a passage are found by the exclusive or
    of two random numbers. Where two entries meet they share their bits, so a count may come out too
    high, never too low.
    """

    by_passage: np.ndarray
    by_term: np.ndarray
    bits: np.ndarray
    needed: np.ndarray     # by passage

    @classmethod
    def of(cls, terms: list[np.ndarray], needed: list[int], size: int) -> SharedWords:
        """For passages of which ``needed`` words have to stand in a text; there are ``size`` terms."""
        lengths = np.array([len(t) for t in terms])
        slots = 1 << int(8 * lengths.sum()).bit_length()
        random = np.random.default_rng(0)
        by_passage, by_term = random.integers(0, slots, len(terms)), random.integers(0, slots, size)
        bits = np.zeros(slots, np.uint64)
        bit = np.uint64(1) << ragged(np.zeros(len(terms), np.int64), lengths).astype(np.uint64)
        np.bitwise_or.at(bits, np.repeat(by_passage, lengths) ^ by_term[np.concatenate(terms)], bit)
        return cls(by_passage, by_term, bits, np.array(needed))

    def enough(self, term: np.ndarray, start: np.ndarray, stop: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """For each stretch of ``term`` and its passage, whether it may hold as many words as needed."""
        known = term >= 0
        before = np.concatenate([[0], np.cumsum(known)])
        names, start, stop = self.by_term[term[known]], before[start], before[stop]
        found = np.zeros(len(passage), bool)
        for i in range(0, len(passage), 1 << 14):
            some = slice(i, i + (1 << 14))
            # Long stretches first, so that those at their end can be left out.
            order = np.argsort(start[some] - stop[some], kind="stable")
            at, name = start[some][order], self.by_passage[passage[some][order]]
            sizes = stop[some][order] - at
            taken = np.zeros(len(order), np.uint64)
            for k, n in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")):
                free = self.bits[names[at[:n] + k] ^ name[:n]] & ~taken[:n]
                taken[:n] |= free & (~free + np.uint64(1))  # one of the passage's words for each word
            found[i + order] = np.bitwise_count(taken) >= self.needed[passage[some][order]]
        return found


@dataclass(frozen=True)
class Searcher:
    """Finds the passages of one block of the benchmark in document texts."""

    passages: Passages
    signatures: Signatures
    shared: SharedWords
    basis: np.ndarray    # weighted terms x rank, and a row of zeros
    vectors: np.ndarray  # passages x rank, of length 1
    cosine: float
    in_order: float
    in_order_with_answer: float

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float]]:
        """Row of the text, passage, cosine and share of its words found in order."""
        hashes, starts, stops = split_words(texts)
        term = lookup(self.passages.vocabulary, hashes)
        sizes = np.array([len(w) for w in self.passages.words])
        for shorter, window in zip((0, *WINDOWS), WINDOWS):
            held = np.flatnonzero((sizes > shorter) & (sizes <= window))
            n = np.where(stops > starts, np.maximum(-(-(stops - starts - window) // (window // 4)), 0) + 1, 0)
            row = np.repeat(np.arange(len(n)), n)
            at = starts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * (window // 4)
            end = np.minimum(at + window, stops[row])
            near_start = np.maximum(at - window // 4, starts[row])
            near_end = np.minimum(end + window // 4, stops[row])
            passage, first, last = self.signatures.places(term, held, window + 2 * (window // 4))
            # Windows are in order, so those that have both hits near them follow each other.
            begin = np.searchsorted(near_end, last, side="right")
            count = np.maximum(np.searchsorted(near_start, first, side="right") - begin, 0)
            pairs = np.unique(ragged(begin, count) * len(sizes) + np.repeat(passage, count))
            near, passage = np.divmod(pairs, len(sizes))
            enough = self.shared.enough(term, near_start[near], near_end[near], passage)
            pairs, near, passage = pairs[enough], near[enough], passage[enough]
            short = np.array(self.passages.short, bool)[passage]
            # Short passages are too small a part of a window to show in its direction.
            proposed = [(near[short], passage[short], np.zeros(short.sum())),
                        *self.closest(np.unique(near[~short]), term, at, end, held)]
            i, j, similarity = map(np.concatenate, zip(*proposed))
            possible = np.isin(i * len(sizes) + j, pairs)
            for i, j, similarity in zip(i[possible], j[possible], similarity[possible]):
                if found := self.verify(j, hashes[near_start[i]:near_end[i]]):
                    yield int(row[i]), int(j), float(similarity), found

    def closest(self, windows: np.ndarray, term: np.ndarray, at: np.ndarray, end: np.ndarray,
                held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows, the passages among ``held`` that lie close to them in the latent space, and their cosine."""
        for some in np.array_split(windows, -(-len(windows) // 256)) if len(windows) else ():
            sizes = end[some] - at[some]
            # Unknown words have the index -1, that of a last row of zeros.
            latent = np.add.reduceat(self.basis[term[ragged(at[some], sizes)]], np.cumsum(sizes) - sizes)
            latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
            cosine = latent @ self.vectors[held].T
            i, j = np.nonzero(cosine >= self.cosine)
            yield some[i], held[j], cosine[i, j]

    def verify(self, passage: int, near: np.ndarray) -> float:
        """The share of the passage's words that stand in ``near`` in order; 0 if too few do."""
        words, answer = self.passages.words[passage], self.passages.answers[passage]
        share = common_in_order(words, near) / len(words)
        answered = len(answer) and common_in_order(answer, near) == len(answer)
        if self.passages.short[passage]:
            return share if answered and share >= SHORT_IN_ORDER else 0.0
        return share if share >= (self.in_order_with_answer if answered else self.in_order) else 0.0


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.4, in_order: float = 0.6,
               in_order_with_answer: float = 0.5, block: int = 2_000_000) -> DataFrame:
    """Find the benchmark items whose passages stand in documents, whole or reworded.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``. The passages closest to a
    window of a document in the latent space, by ``cosine``, are its candidates. The document leaks
    one if ``in_order`` of the passage's words stand near the window in the passage's order, or
    ``in_order_with_answer`` of them along with the whole answer. An item of under 8 words needs its
    answer there, and four fifths of all its words; where scripts put no spaces, characters count
    as words. Returns ``doc_id``, ``item_id``, ``similarity`` (0 for short items) and ``overlap``
    for each pair found.

    The benchmark is taken in blocks of about ``block`` characters, whose model is small enough to
    send to every task, and every document is searched for each. Null and empty texts leak nothing.
    """
    docs = docs.select("doc_id", "text")
    schema = StructType([docs.schema["doc_id"], benchmark.schema["item_id"],
                         StructField("similarity", DoubleType()), StructField("overlap", DoubleType())])
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    benchmark = benchmark.select("item_id", "text", answer.alias("answer"))
    size = benchmark.agg(F.sum(F.char_length(F.concat_ws(" ", "text", "answer")))).first()[0]
    blocks = max(1, -(-(size or 0) // block))
    found = []
    for i in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toPandas()
        passages = Passages.of(*(part[c].tolist() for c in ("item_id", "text", "answer")))
        if passages.items:
            searcher = _searcher(docs, passages, cosine, in_order, in_order_with_answer)
            found.append(docs.mapInArrow(_task(searcher, schema), schema))
    pairs = reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
    return pairs.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"),
                                                  F.max("overlap").alias("overlap"))


def _searcher(docs: DataFrame, passages: Passages, cosine: float, in_order: float,
              in_order_with_answer: float) -> Searcher:
    frequencies, n = document_frequencies(docs, passages.vocabulary)
    weights = np.log((n + 1) / (frequencies + 1)) + 0.1
    terms = [lookup(passages.vocabulary, w) for w in passages.words]
    rows = docs.sparkSession.createDataFrame([(t.tolist(),) for t in terms], "terms array<bigint>")
    basis = latent_space(rows.repartition(8), weights) * weights[:, None]
    vectors = np.array([basis[t].sum(0) for t in terms])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    least = min(in_order, in_order_with_answer)
    needed = [max(1, math.ceil((SHORT_IN_ORDER if short else least) * len(t) - 1e-9))
              for t, short in zip(terms, passages.short)]
    basis = np.vstack([basis, np.zeros((1, basis.shape[1]))])
    return Searcher(passages, Signatures.of(terms, needed, weights), SharedWords.of(terms, needed, len(weights)), basis.astype(np.float32),
                    vectors.astype(np.float32), cosine, in_order, in_order_with_answer)


def _task(searcher: Searcher, schema: StructType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            best: dict[tuple[int, object], tuple[float, float]] = {}
            for row, passage, similarity, overlap in searcher.search(batch.column(1)):
                key = row, searcher.passages.items[passage]
                best[key] = max(best.get(key, (0.0, 0.0)), (similarity, overlap))
            ids = batch.column(0).take(pa.array([row for row, _ in best], pa.int64()))
            rest = [[item for _, item in best], *([v[i] for v in best.values()] for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(v, t) for v, t in zip(rest, _arrow_types(schema)))], schema.names)
    return search


def _arrow_types(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type
    return [to_arrow_type(field.dataType) for field in schema.fields[1:]]
