"""Token ids of a corpus as flat binary files with a succinct index of document boundaries.

Each file holds the ids of many documents one after the other, and where documents end as an
Elias-Fano sequence (see :mod:`eventcast.llm.elias_fano`), so any document can be read without a
table of 64-bit offsets. Files are written by Spark itself and reach every store it can write to.

Layout of a file, numbers little-endian: ``TOKENS01``; six 64-bit numbers (shard, number of the
file in its shard, bytes per id, documents without ``doc_id``, smallest ``doc_id``, number of ids);
the Elias-Fano sequences of the documents' ends and of ``doc_id`` less the smallest; the ids; a
final newline, which Spark's text writer adds.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventcast.llm.arrow_text import blank_separated, chunks
from eventcast.llm.elias_fano import EliasFano

MAGIC = b"TOKENS01"
HEADER = "<QQQQqQ"
FILE_IDS = 1 << 24  # ids in a file, unless a single document has more
CHUNK = 8 << 20     # bytes of text encoded at once; words that come again in them are looked up once

# Letters whose small forms are single letters too, and marks that never belong to a word's letters.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")


@dataclass(frozen=True)
class TokenFile:
    """The documents of one file; ``ids`` is a view of the file's bytes."""

    shard: int
    number: int
    doc_ids: list
    ends: EliasFano
    ids: np.ndarray

    @classmethod
    def parse(cls, data: memoryview) -> TokenFile:
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        shard, number, width, nameless, least, size = struct.unpack_from(HEADER, data, at := len(MAGIC))
        ends, used = EliasFano.from_bytes(data[at + struct.calcsize(HEADER):])
        names, more = EliasFano.from_bytes(data[(at := at + struct.calcsize(HEADER) + used):])
        doc_ids = [None] * nameless + [least + int(v) for v in names.values()]
        return cls(shard, number, doc_ids, ends, np.frombuffer(data, f"<u{width}", size, at + more))

    def to_bytes(self) -> bytes:
        named = [d for d in self.doc_ids if d is not None]
        least = named[0] if named else 0
        names = EliasFano.build(np.array([d - least for d in named], np.uint64))
        return b"".join([MAGIC, struct.pack(HEADER, self.shard, self.number, self.ids.itemsize,
                                            len(self.doc_ids) - len(named), least, len(self.ids)),
                         self.ends.to_bytes(), names.to_bytes(), self.ids.tobytes()])

    def document(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document of the file, found by two selects."""
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]


class WordIds:
    """Ids of words as bytes, each word encoded once; all are forgotten when too many are held."""

    def __init__(self, tokenizer: Tokenizer, code: str, size: int = 500_000, longest: int = 64):
        self.tokenizer, self.code, self.size, self.longest = tokenizer, code, size, longest
        self.known: dict[str, bytes] = {}
        self.model = tokenizer.model
        # Added tokens may be any part of a text, so words then need the general rules.
        general = any(not t.special for t in tokenizer.get_added_tokens_decoder().values())
        # Letters that the tokenizer writes one by one, wherever they stand in a word, and how.
        self.letters = {ord(c): found[0][1:-1] for c in ("" if general else LETTERS)
                        if len(found := self.pieces(f"a{c}b")) == 1 and found[0][:1] + found[0][-1:] == "ab"}
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else r"(?!)")
        # Whether capitals count as small letters, and marks are always parted from letters.
        small = LETTERS.lower()
        self.parted = (not general and self.pieces(LETTERS) == self.pieces(small) and len(self.pieces(small)) == 1 and all(
            self.pieces("".join(m + c for c in small) + m) == [p for c in small for p in (m, *self.pieces(c))] + [m]
            for m in MARKS))

    def pieces(self, text: str) -> list[str]:
        """The pieces that the tokenizer's model gets of a text."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        split = self.tokenizer.pre_tokenizer
        return [p for p, _ in split.pre_tokenize_str(normal)] if split else [normal]

    def split(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Parts of words that can be encoded on their own, and where each word's parts start and stop."""
        if self.parted:
            simple = pc.match_substring_regex(words, f"^[{LETTERS}0-9{re.escape(MARKS)}]*$")
            words = pc.if_else(simple, pc.utf8_lower(words), words)
            words = pc.replace_substring_regex(words, f"([{LETTERS}])([{re.escape(MARKS)}])", r"\1 \2")
        return blank_separated(words)

    def encode(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.size:
            self.known.clear()
        known, fresh, rest = self.known, {}, []
        plain, letters, tokenize, code = self.plain.fullmatch, self.letters, self.model.tokenize, self.code
        for word in words:
            if word not in known:
                if plain(word):
                    fresh[word] = array(code, [t.id for t in tokenize(word.translate(letters))]).tobytes()
                else:
                    rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            fresh[word] = array(code, found.ids).tobytes()
        ids = [fresh[w] if w in fresh else known[w] for w in words]
        known.update((w, i) for w, i in fresh.items() if len(w) <= self.longest)
        return ids


@lru_cache(maxsize=2)
def _encoder(definition: str) -> tuple[WordIds, np.dtype]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    code = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
    return WordIds(tokenizer, code), np.dtype(code)


def encode_words(texts: pa.Array, words: WordIds, kind: np.dtype, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by ``end_id``, and where each text's ids end."""
    found, _, stops = blank_separated(texts)
    coded = found.dictionary_encode()
    parts, first, _ = words.split(coded.dictionary)
    different = parts.dictionary_encode()
    # The last word of all, with one part, is the end of a text.
    known = [*words.encode(different.dictionary.to_pylist()), np.array([end_id], kind).tobytes()]
    ids = pa.array(known, pa.large_binary()).take(pa.array(np.append(different.indices, len(known) - 1)))
    places = np.frombuffer(ids.buffers()[1], np.int64)
    bounds = places[np.append(first, [len(parts), len(parts) + 1])]  # a word's parts follow each other
    by_word = pa.Array.from_buffers(pa.large_binary(), len(first) + 1, [None, pa.py_buffer(bounds), ids.buffers()[2]])
    ids = by_word.take(pa.array(np.insert(coded.indices.to_numpy(), stops, len(first))))
    ends = np.frombuffer(ids.buffers()[1], np.int64)[stops + np.arange(1, len(texts) + 1)] // kind.itemsize
    return np.frombuffer(ids.buffers()[2], kind, ends[-1] if len(ends) else 0), ends


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1,
                      file_ids: int = FILE_IDS) -> str:
    """Encode each row's whole ``text`` and write the ids in ascending order of ``doc_id``.

    ``tokenizer_file`` is a ``tokenizers`` definition on the machine that starts the job. It has to
    treat blanks as mere separators, as word-level BPE does: each different word is then encoded
    only once. Texts that look like special tokens are ordinary text. Every document ends with
    ``end_id``, so a null or empty text has one id. Rows without a ``doc_id`` come first, and rows
    that share one follow each other. Files hold about ``file_ids`` ids. Creates and returns ``folder``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, kind = _encoder(definition)
        encoded = ((b.column(0).to_pylist(), *encode_words(b.column(1), words, kind, end_id)) for b in chunks(batches, size=min(CHUNK, file_ids)))
        for number, (doc_ids, ends, ids) in enumerate(_files(encoded, file_ids)):
            data = TokenFile(TaskContext.get().partitionId(), number, doc_ids, EliasFano.build(ends), ids).to_bytes()
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

    order = ["doc_id", "row"]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     # Tells rows apart that share a doc_id, so that any number of them can be dealt out.
     .withColumn("row", F.monotonically_increasing_id())
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(pack, "value binary")
     .select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(folder))
    return folder


def _files(encoded: Iterator[tuple[list, np.ndarray, np.ndarray]], size: int) -> Iterator[tuple]:
    """Join documents (``doc_id``, ids, where each one's ids end) until they have ``size`` ids."""
    held: list[tuple] = []
    for part in encoded:
        held.append(part)
        if sum(len(ids) for _, ids, _ in held) >= size:
            yield _joined(held)
            held = []
    if held:
        yield _joined(held)


def _joined(parts: list[tuple]) -> tuple[list, np.ndarray, np.ndarray]:
    before = np.cumsum([0, *(len(ids) for _, ids, _ in parts)])
    return ([d for doc_ids, _, _ in parts for d in doc_ids],
            np.concatenate([ends + b for (_, _, ends), b in zip(parts, before)]),
            np.concatenate([ids for _, ids, _ in parts]))


def read_token_files(spark: SparkSession, files: str) -> DataFrame:
    """The documents in the files that :func:`write_token_files` wrote.

    Returns ``doc_id``, ``start`` (number of ids of all documents before it), ``n_tokens`` and
    ``ids``, as little-endian unsigned 32-bit numbers.
    """
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [struct.unpack_from(HEADER, data.as_buffer(), len(MAGIC)) for data in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in heads], pa.int64()) for i in (0, 1, 5)],
                                             ["shard", "number", "n"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                file = TokenFile.parse(memoryview(data.as_buffer()))
                ends = file.ends.values().astype(np.int64)
                # Widened in parts, which keeps the batches small.
                edges = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(file.ids), 1 << 20)), len(ends)))
                for i, j in zip(edges, edges[1:]):
                    first = ends[i - 1] if i else 0
                    ids, bounds = file.ids[first:ends[j - 1]].astype("<u4"), np.append(first, ends[i:j]) - first
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.shard] * (j - i), pa.int64()), pa.array([file.number] * (j - i), pa.int64()),
                         pa.array(file.doc_ids[i:j], pa.int64()), pa.array(bounds[:-1] + first), pa.array(np.diff(bounds)),
                         pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer((bounds * 4).astype(np.int32)),
                                                                    pa.py_buffer(ids)])],
                        ["shard", "number", "doc_id", "at", "n_tokens", "ids"])

    stored = spark.read.format("binaryFile").load(files).select("content")
    counts = stored.select(F.substring("content", 1, len(MAGIC) + struct.calcsize(HEADER)).alias("content")).mapInArrow(
        sizes, "shard bigint, number bigint, n bigint").checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard, and one for each file of millions of ids: small enough to send to every task.
    shards = counts.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier.orderBy("shard")), F.lit(0)).alias("before"))
    places = counts.join(F.broadcast(shards), "shard").select("shard", "number", (F.col("before") + F.coalesce(
        F.sum("n").over(earlier.partitionBy("shard").orderBy("number")), F.lit(0))).alias("before"))
    return (stored.mapInArrow(documents, "shard bigint, number bigint, doc_id bigint, at bigint, n_tokens bigint, ids binary")
            .join(F.broadcast(places), ["shard", "number"])
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids"))
