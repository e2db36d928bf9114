"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon turns words into a few symbols: insults, threats, whom they address, negations and
verbs of reporting. Small transducers rewrite that stream one after the other: what is denied
or merely reported loses weight, what is aimed at somebody gains some. They are composed into
one table beforehand, so a clause is scored in a single pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventcast.llm.arrow_text import chunks

TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:\n]")
SYMBOLS = OTHER, INSULT, ACTOR, VERB, TARGET, NEGATION, REPORT, END, THREAT, DENIED, REPORTED, AIMED = range(12)

# English words the grammar starts from; insults of a corpus are learned besides.
WORDS = {
    INSULT: "idiot moron scum loser stupid worthless pathetic disgusting trash vermin imbecile",
    ACTOR: "i i'll i'm we we'll we're they they'll he he'll she she'll someone somebody",
    VERB: "kill hurt strangle stab shoot destroy murder",
    TARGET: "you your you're yourself him her them his their these those",
    NEGATION: "not no never isn't aren't wasn't don't doesn't won't nobody without",
    REPORT: "said says say wrote writes called calls claimed claims reported reports quoted",
    END: ". ! ? ; : \n",
}
# An insult of this list may also describe a thing, so on its own it decides nothing.
WEIGHT = {INSULT: 0.3}


class Transducer:
    """Arcs from a state and a symbol to a state, another symbol and a factor for its weight.

    Symbols without an arc pass unchanged and leave the state as it is.
    """

    def __init__(self, arcs: dict[tuple[int, int], tuple[int, int, float]]):
        self.arcs = arcs

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def then(self, after: Transducer) -> Transducer:
        """One transducer that feeds what this one emits to ``after``."""
        numbers, arcs, todo = {(0, 0): 0}, {}, [(0, 0)]
        while todo:
            pair = todo.pop()
            for symbol in SYMBOLS:
                mine, between, factor = self.step(pair[0], symbol)
                theirs, out, more = after.step(pair[1], between)
                if (mine, theirs) not in numbers:
                    numbers[mine, theirs] = len(numbers)
                    todo.append((mine, theirs))
                arcs[numbers[pair], symbol] = numbers[mine, theirs], out, factor * more
        return Transducer(arcs)


def threats(reach: int = 3) -> Transducer:
    """Somebody, a violent verb and a person it is done to, in this order or with the person first.

    The verb has to follow the actor within ``reach`` tokens, and the person the verb. States say
    what was last seen and how long ago: 0 nothing, then the actor, the verb, the person, and the
    actor after the person.
    """
    actor, verb, person, both = (1 + i * reach for i in range(4))
    plain = (OTHER, NEGATION, REPORT, INSULT)
    arcs = {(s, END): (0, END, 1.0) for s in range(1, both + reach)}
    for first in (actor, verb, person, both):
        for state in range(first, first + reach):
            for symbol in plain:
                arcs[state, symbol] = (state + 1 if state + 1 < first + reach else 0), symbol, 1.0
    for state in range(both + reach):
        # The person comes first only if the actor follows at once: "you I will kill".
        arcs[state, ACTOR] = (both if state == person else actor), OTHER, 1.0
        arcs[state, TARGET] = (0, THREAT, 1.0) if verb <= state < person else (person, TARGET, 1.0)
        arcs[state, VERB] = (verb if actor <= state < verb else 0), OTHER, 1.0
        if state >= both:
            arcs[state, VERB] = 0, THREAT, 1.0
    return Transducer(arcs)


def within(trigger: int, weighed: tuple[int, ...], result: int, factor: float, reach: int | None = None) -> Transducer:
    """After ``trigger``, and for ``reach`` tokens or to the clause's end, weigh some symbols anew."""
    last = reach or 1
    arcs = {(0, trigger): (1, trigger, 1.0)}
    for state in range(1, last + 1):
        after = state if reach is None else (state + 1) % (last + 1)
        for symbol in (OTHER, TARGET, REPORT, NEGATION):
            arcs[state, symbol] = after, symbol, 1.0
        arcs[state, trigger] = 1, trigger, 1.0
        arcs[state, END] = 0, END, 1.0
        for symbol in weighed:
            arcs[state, symbol] = after, result, factor
    return Transducer(arcs)


GRAMMAR = (threats().then(within(NEGATION, (INSULT, THREAT), DENIED, 0.2, reach=4))
           .then(within(REPORT, (INSULT, THREAT), REPORTED, 0.5)).then(within(TARGET, (INSULT,), AIMED, 3.0)))


class Lexicon(dict):
    """Symbol and weight of each token; ``stem*`` stands for all words with that beginning."""

    SIZE = 300_000

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.terms = {w: (symbol, WEIGHT.get(symbol, 1.0)) for symbol, words in WORDS.items() for w in words.split(" ")}
        self.terms |= {term: (INSULT, weight) for term, weight in learned.items()}

    def __missing__(self, token: str) -> tuple[int, float] | None:
        if len(self) >= self.SIZE:
            self.clear()
        found = self[token] = next((self.terms[t] for t in terms_of(token) if t in self.terms), None)
        return found


def terms_of(token: str) -> list[str]:
    """What a lexicon may know a token by: the word, then its stems, longest first."""
    return [token, *(token[:n] + "*" for n in (6, 5, 4) if len(token) > n)]


def score(text: str, lexicon: Lexicon) -> float:
    """From 0 (no clause matches) towards 1 with the weight of the text's toxic clauses."""
    found = list(map(lexicon.__getitem__, TOKEN.findall(text.lower())))
    if not any(entry and entry[0] in (INSULT, VERB) for entry in set(found)):
        return 0.0
    state = total = clause = 0
    for entry in found:
        symbol, weight = entry or (OTHER, 0.0)
        state, out, factor = GRAMMAR.arcs[state, symbol]
        if out in (INSULT, THREAT, DENIED, REPORTED, AIMED):
            clause = max(clause, weight * factor)
        elif out == END:
            total, clause = total + clause, 0
    return 1 - math.exp(-total - clause)


def first_places(text: str) -> dict[str, str]:
    """Every term of a text with the word before its first place."""
    tokens = [t for t in TOKEN.findall(text.lower()) if t[0].isalpha()]
    return {term: before for before, token in zip(["", *tokens][-2::-1], tokens[::-1])
            for term in terms_of(token)}


def labelled_sample(docs: DataFrame, labels: DataFrame, texts: int = 40_000) -> DataFrame:
    """Rows ``(doc_id, text, toxic)`` of about ``texts`` labelled documents, for :func:`learn_insults`.

    They are chosen by a hash of their id before any text is read. Only their ids are sent to where
    the documents are, and only their texts are written out, so both stay small at any size.
    """
    share = min(1.0, texts / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()


def learn_insults(labelled: DataFrame, texts: int = 4_000, contexts: int = 5,
                  purity: float = 0.9) -> dict[str, float]:
    """Learn insulting words and stems from rows ``(doc_id, text, toxic)``.

    Candidates are the terms that stand after at least ``contexts`` different words in toxic
    texts, so that copies of one text prove nothing. About ``texts`` toxic texts are read for
    them, chosen by a hash of their id, which bounds the lexicon. All labelled texts are then
    searched for the candidates, and copies count once: a term enters if toxic texts make up
    ``purity`` of those that hold it. Its weight is the logarithm of those odds, scaled to at most 1.
    """
    toxic = labelled.where(F.col("toxic").cast("int") == 1).select("doc_id", "text")
    share = min(1.0, texts / max(toxic.count(), 1))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = [place for text in batch.column(1) for place in first_places(text.as_py() or "").items()]
            terms, before = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(before, pa.string())],
                                             ["term", "before"])

    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000
    found = (toxic.where(picked).mapInArrow(places, "term string, before string").distinct()
             .groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= contexts).toPandas())
    terms = sorted(found.term)
    numbers = {term: i for i, term in enumerate(terms)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = []
            for text in batch.column(1):
                words = set(TOKEN.findall((text.as_py() or "").lower()))
                found.append(np.array([numbers[t] for t in {t for w in words for t in terms_of(w)} & numbers.keys()],
                                      np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(found, pa.binary())],
                                             ["toxic", "digest", "terms"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(terms)), np.int64)
        for batch in batches:
            for toxic, found in zip(*(c.to_pylist() for c in batch.columns)):
                total[toxic, np.frombuffer(found, np.int32)] += 1
        toxic, term = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.int32()), pa.array(term), pa.array(total[toxic, term])],
                                         ["toxic", "term", "n"])

    label = F.col("toxic").cast("int").alias("toxic")
    texts_found = (labelled.select("doc_id", "text", label, F.xxhash64("text").alias("digest")).where("toxic in (0, 1)")
                   .mapInArrow(search, "toxic int, digest bigint, terms binary")
                   .groupBy("toxic", "digest").agg(F.first("terms").alias("terms")))
    counts = np.zeros((2, len(terms)), np.int64)
    for r in (texts_found.select("toxic", "terms").mapInArrow(count, "toxic int, term bigint, n bigint")
              .groupBy("toxic", "term").agg(F.sum("n").alias("n")).collect()):
        counts[r["toxic"], r["term"]] = r["n"]
    return {term: min(1.0, math.log((n + 1) / (others + 1)) / math.log(contexts + 1))
            for term, others, n in zip(terms, *counts.tolist()) if n >= purity * (n + others)}


def score_toxicity(docs: DataFrame, learned: dict[str, float]) -> DataFrame:
    """Score each row's whole ``text``; returns ``doc_id`` and ``score`` (0 to 1).

    ``learned`` adds terms to the built-in English ones. Null and empty texts score 0.
    """
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(learned)
        for batch in chunks(batches):
            found = [score(t, lexicon) for t in pc.fill_null(batch.column(1), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
