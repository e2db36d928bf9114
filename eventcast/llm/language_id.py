"""Language identification with bit-sliced Bloom filters over character n-grams.

All languages share one table of slots. Bit ``l`` of a slot belongs to the Bloom filter of
language ``l``, so the bitwise AND of an n-gram's slots names every language that holds the
n-gram in one look-up. A text goes to the language with the largest share of its n-grams,
after taking off the share that the filter reports by accident.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from eventcast.llm.arrow_text import chunks, flat, sums

UNDETERMINED = "und"
SLOT_BITS = 18
TEXT_WEIGHT = 1 << 32  # shared out among the n-grams of a text, so that long texts count no more than others
HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))

# Bytes of letters stay (all of a non-ASCII character count as one); every other byte is a space.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_KEPT = np.where(_LETTER, np.arange(256), ord(" ")).astype(np.uint8)


@dataclass(frozen=True)
class LanguageFilters:
    """``slots[w]`` holds the bits of languages ``64 w`` to ``64 w + 63``."""

    languages: tuple[str, ...]
    slots: tuple[np.ndarray, ...]
    accidental: np.ndarray  # per language, the share of unknown n-grams its filter reports


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """4-byte n-grams of lower-cased words with the space before and after, and their bounds.

    Returns the codes of all texts, and per text where its own codes start and stop.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), "   ", "")
    data, offsets = flat(padded)
    data = np.concatenate([_KEPT[data], np.full(3, ord(" "), np.uint8)])
    codes = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    letter = _LETTER[data]
    used = letter[:-3] | letter[1:-2]
    place = np.concatenate([[0], np.cumsum(used)])[offsets]
    return codes[used], place[:-1], place[1:]


def slots_of(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * k) >> np.uint32(32 - SLOT_BITS) for k in HASHES]


def build_filters(grams: dict[str, np.ndarray]) -> LanguageFilters:
    """Set each language's bit in the slots of its n-grams."""
    languages = tuple(sorted(grams))
    slots = tuple(np.zeros(1 << SLOT_BITS, np.uint64) for _ in range(0, len(languages), 64))
    accidental = np.zeros(len(languages))
    for i, language in enumerate(languages):
        bit = np.uint64(1 << i % 64)
        for at in slots_of(grams[language].astype(np.uint32)):
            slots[i // 64][at] |= bit
        accidental[i] = np.mean(slots[i // 64] & bit != 0) ** len(HASHES)
    return LanguageFilters(languages, slots, accidental)


def identify(texts: pa.Array, filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    """The language of each text and a score from 0 to 1; see :func:`detect_languages`."""
    codes, starts, stops = ngrams(texts)
    found = slots_of(codes)
    shares = np.zeros((len(filters.languages), len(texts)))
    for word, slots in enumerate(filters.slots):
        masks = np.bitwise_and.reduce([slots[at] for at in found])
        for i in range(64 * word, min(64 * word + 64, len(filters.languages))):
            hits = sums((masks >> np.uint64(i % 64)).astype(np.uint8) & 1, starts, stops)
            rate = hits / np.maximum(stops - starts, 1)
            shares[i] = np.maximum(rate - filters.accidental[i], 0) / (1 - filters.accidental[i])
    has_letter = stops > starts
    for i in np.flatnonzero(has_letter):  # non-ASCII symbols passed for letters so far
        has_letter[i] = any(map(str.isalpha, texts[i].as_py()))
    best = shares.argmax(0) if len(shares) else np.zeros(len(texts), int)
    top = shares.max(0) if len(shares) else np.zeros(len(texts))
    score = np.where(has_letter, top * top / np.maximum(shares.sum(0), 1e-12), 0)
    known = has_letter & bool(filters.languages)
    return [filters.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], score


def learn_filters(labelled: DataFrame, texts_per_language: int = 2_000,
                  ngrams_per_language: int = 8_000, own_share: float = 0.2) -> LanguageFilters:
    """Learn filters from rows ``(doc_id, text, lang)``; rows without a language are left out.

    About ``texts_per_language`` texts of each language are read, chosen by a hash of their id,
    and its ``ngrams_per_language`` most frequent n-grams enter its filter. Both bounds keep
    the model the same size however large the corpus is.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n"))
              .collect()}
    if not counts:
        return build_filters({})
    share = F.create_map(*[F.lit(x) for k, n in counts.items()
                           for x in (k, min(1.0, texts_per_language / n))])
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            codes, starts, stops = ngrams(batch.column(1))
            of = np.repeat(np.arange(batch.num_rows), stops - starts)
            names = batch.column(2).dictionary_encode()
            pairs, at = np.unique(names.indices.to_numpy()[of].astype(np.uint64) << np.uint64(32)
                                  | codes, return_inverse=True)
            n = np.bincount(at, (TEXT_WEIGHT // np.maximum(stops - starts, 1))[of], len(pairs))
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array((pairs >> np.uint64(32)).astype(np.int64))),
                 pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                 pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    grams = (labelled.where(picked).mapInArrow(count, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # Quotations in another language leave traces: a language keeps what is frequent in it
    # compared with the others. Samples differ in size, so shares of their totals are compared.
    totals = {r["lang"]: r["n"] for r in grams.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return build_filters({lang: np.zeros(0, np.int64) for lang in counts})
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
    grams = grams.withColumn("share", F.col("n") / total[F.col("lang")])
    most = F.max("share").over(Window.partitionBy("gram"))
    grams = grams.withColumn("most", most).where(F.col("share") >= own_share * F.col("most"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = grams.withColumn("rank", rank).where(F.col("rank") <= ngrams_per_language).toPandas()
    return build_filters({lang: top.gram[top.lang == lang].to_numpy() for lang in counts})


def detect_languages(docs: DataFrame, filters: LanguageFilters, keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict the language of each row's whole ``text``.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1; near 1 when only one language
    holds the n-grams), then the columns named in ``keep``. A null text or one without a letter
    gives ``und`` and score 0, as does any text when no language was learned. Equal shares go to
    the first language by name.
    """
    schema = StructType([docs.schema["doc_id"], StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), *(docs.schema[c] for c in keep)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            languages, score = identify(batch.column(1), filters)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(score),
                 *batch.columns[2:]], schema.names)

    inputs = [F.col("doc_id"), F.col("text"), *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep))]
    return docs.select(inputs).mapInArrow(predict, schema)
