"""Near-duplicate documents by SimHash, found through an index on positional bytes.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least ``8 - d`` of their
eight bytes at the same positions, and so at least ``7 - d`` of the first seven. The inverted index
has a posting list for every ``7 - d`` of those positions and the bytes there. Within a list, the
shared bytes of each pair are tallied over all eight positions, pairs that reach the guaranteed
minimum are retained, and only these are compared bit by bit. Lists on single bytes would each hold
1/256 of the corpus, and their pairs would grow with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventcast.llm.arrow_text import chunks
from eventcast.llm.components import connected_components

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included.

    Words are runs of anything but ASCII blanks, with A-Z in lower case. A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    # bytes.lower and bytes.split know ASCII only, which is what the definition asks for.
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    stops = (ends[min(words, len(found)) - 1:] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts, stops)],
                      "<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    ones = [np.bincount(lanes[:, i], minlength=256) @ _BITS for i in range(8)]
    return int.from_bytes(np.packbits(np.concatenate(ones) * 2 > len(hashes), bitorder="little")
                          .tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each row's whole text, as a signed long."""
    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             schema.names)

    return docs.select("doc_id", "text").mapInArrow(compute, schema)


def within(members: np.ndarray, fingerprint: np.uint64, max_bits: int) -> np.ndarray:
    """Which ``members`` differ from ``fingerprint`` in at most ``max_bits`` bits, as places in the array."""
    differing = members ^ fingerprint
    shared = np.count_nonzero(differing.view(np.uint8).reshape(-1, 8) == 0, axis=1)
    retained = np.flatnonzero(shared >= 8 - max_bits)
    return retained[np.bitwise_count(differing[retained]) <= max_bits]


def groups_within(members: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Split distinct fingerprints into groups linked by at most ``max_bits`` differing bits.

    Walks from one fingerprint to all still unreached ones near it, so memory is that of the
    members themselves, not of their pairs.
    """
    rest = members
    while len(rest):
        reached, group, rest = [rest[0]], [], rest[1:]
        while reached:
            group.append(at := reached.pop())
            near = within(rest, at, max_bits)
            if len(near):
                reached.extend(rest[near])
                rest = np.delete(rest, near)
        yield np.array(group)


def links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``max_bits`` bits.

    Every posting list gives one link for each member but the first of a group. ``max_bits`` is
    at most 6, as lists need a byte to meet on.
    """
    index = [(n, sum(0xFF << 8 * i for i in kept)) for n, kept in
             enumerate(combinations(range(7), 7 - max_bits))]
    signed = [(n, int(np.uint64(mask).astype(np.int64))) for n, mask in index]
    posting = F.explode(F.array(*[F.struct(F.lit(n).alias("positions"),
                                           F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes"))
                                  for n, mask in signed]))
    # Each row becomes dozens: deal them out anew, or the few tasks that read them do all the work.
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = (distinct.select("fingerprint").repartition(partitions).select("fingerprint", posting.alias("at"))
             .groupBy("at.positions", "at.bytes").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.zeros((0, 2), np.int64)]
            for members in batch.column(0):
                members = np.sort(members.values.to_numpy())
                for group in groups_within(members.view(np.uint64), max_bits):
                    group = np.sort(group.view(np.int64))
                    pairs.append(np.stack([group[1:], np.full(len(group) - 1, group[0])], 1))
            found = np.concatenate(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return lists.mapInArrow(verify, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached over any number of links. Null, empty and blank
    texts have fingerprint 0 and are linked like any other. Rows may repeat; a null ``doc_id``
    never names a component unless all its members lack one.
    """
    rows = fingerprints(docs, words).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["vertex"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written out, so that a fingerprint shared by very many rows can be split in the join.
    named = rooted.join(first, "root").select("fingerprint", "component_id").checkpoint()
    return (rows.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
