"""Token files, periodic runs and hard negatives against plain versions. All rows are made up."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventcast.llm.cover_tree import CoverTree, Search
from eventcast.llm.elias_fano import EliasFano
from eventcast.llm.hard_negatives import mine_hard_negatives
from eventcast.llm.periodic_runs import find_runs, periodic_runs
from eventcast.llm.queries import repetition_digests
from eventcast.llm.token_files import TokenFile, _encoder, encode_words, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# --- Elias-Fano sequences and token files


@given(st.lists(st.integers(0, 1 << 63) | st.integers(0, 2000), max_size=700))
@settings(max_examples=150, deadline=None)
def test_elias_fano_gives_back_every_number(numbers):
    numbers = sorted(numbers)
    if len(numbers) < 100 or numbers[-1] < 1 << 40:
        stored = EliasFano.build(np.array(numbers, np.uint64))
        again, size = EliasFano.from_bytes(memoryview(stored.to_bytes() + b"more"))
        assert size == len(stored.to_bytes())
        assert again.values().tolist() == numbers
        assert [again.select(i) for i in range(len(numbers))] == numbers
    with pytest.raises(IndexError):
        EliasFano.build(np.array(numbers, np.uint64)).select(len(numbers))


def test_boundaries_take_few_bits():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 1000, 100_000))
    assert len(EliasFano.build(ends).to_bytes()) * 8 / len(ends) < 12


@given(st.lists(st.text(alphabet="aBst' é'ſΣ1.,́ \x1c\n\t中<|endoftxsarp>", max_size=60), max_size=8))
@settings(max_examples=200, deadline=None)
def test_word_by_word_encoding_equals_that_of_whole_texts(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    words, kind = _encoder(definition)
    ids, ends = encode_words(pa.array(texts, pa.string()), words, kind, 1)
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    want = [e.ids + [1] for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [p.tolist() for p in np.split(ids, ends[:-1])][:len(texts)] == want


def test_marks_and_capitals_do_not_change_the_encoding(tokenizer_file):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice([*"aJKé'ÀŽİ=<-$_(.!,7 \u030c\u0338\u00a0"], n)) for n in rng.integers(0, 40, 3000)]
    with open(tokenizer_file, encoding="utf-8") as file:
        words, kind = _encoder(file.read())
    ids, ends = encode_words(pa.array(texts), words, kind, 1)
    want = Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)
    assert [p.tolist() for p in np.split(ids, ends[:-1])] == [e.ids + [1] for e in want]


def test_forms_of_a_word_are_encoded_once(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        _encoder.cache_clear()
        words, kind = _encoder(file.read())
    encode_words(pa.array(["Word word. WORD, word!! Été", None, "ÉTÉ; word$$$ été"]), words, kind, 1)
    assert {w for w in words.known if w[0].isalpha()} == {"word", "été"}


def test_token_files_hold_all_rows_in_order(spark, tmp_path, tokenizer_file):
    texts = ["one two", None, "", "x" * 5000, "same", "same", "Ünïcode \x00 text", "last " * 600_000]
    rows = [(i, t, 1, "x") for i, t in zip([5, None, -3, 7, 5, 5, 1 << 40, 8], texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, ids string").repartition(3)
    files = write_token_files(docs, tokenizer_file, f"{tmp_path}/all", file_ids=100)
    found = read_token_files(spark, files).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, -3, 5, 5, 5, 7, 8, 1 << 40]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    whole = Tokenizer.from_file(tokenizer_file)
    want = sorted(whole.encode(t or "", add_special_tokens=False).ids + [1] for t in texts)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == want
    stored = spark.read.format("binaryFile").load(files).select("content").collect()
    assert len(stored) > 1
    for file in (TokenFile.parse(memoryview(r.content)) for r in stored):
        assert np.concatenate([file.document(i) for i in range(len(file.doc_ids))]).tolist() == file.ids.tolist()


def test_token_files_of_an_empty_table(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(spark, write_token_files(docs, tokenizer_file, f"{tmp_path}/none")).count() == 0


# --- periodic runs


def plain_runs(words, times=4, at_least=6):
    """Every stretch with every period, kept if no smaller period and no neighbour fits."""
    found = []
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(at_least, times * period) and not any(
                    all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, period)):
                found.append((i, length, period))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


texts_with_runs = st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=9), st.integers(1, 7)),
                           max_size=5).map(lambda parts: [w for words, n in parts for w in words * n])


@given(st.lists(texts_with_runs, max_size=4), st.integers(3, 5))
@settings(max_examples=400, deadline=None)
def test_runs_equal_those_of_a_plain_search(texts, times):
    stops = np.cumsum([0, *map(len, texts)])
    words = np.array([ord(w) for t in texts for w in t], np.int64)
    found = find_runs(words, stops[:-1], stops[1:], times)
    want = [(start + stops[i], *rest) for i, t in enumerate(texts) for start, *rest in plain_runs(t, times)]
    assert [tuple(r) for r in found.tolist()] == want


def test_runs_of_odd_rows(spark):
    rows = [(1, "a b a b  a b a b\n", 1), (2, None, 1), (2, " \t", 1), (3, "no run here", 1), (4, "so " + "w " * 9000 + "end", 1),
            (None, "x x x x x x y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic_runs(docs).collect()}
    assert found == {(1, "a b"): [(0, 8, 2)], (2, ""): [], (3, "no run here"): [], (4, "so w end"): [(1, 9000, 1)],
                     (None, "x y"): [(0, 6, 1)]}
    assert periodic_runs(docs.limit(0)).count() == 0


def test_strongest_repetition_is_chosen_exactly(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "- " + "c " * 6 + "- " + "d " * 6), (2, "plain")], "doc_id long, text string")
    first, plain = sorted(repetition_digests(docs).collect())
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 9, 6, 1, 6000)
    assert (plain.n_runs, plain.start, plain.exponent_milli) == (0, None, None) and plain.runs_sha256


# --- hard negatives


@given(st.integers(0, 10**6), st.integers(1, 900), st.integers(1, 4), st.booleans())
@settings(max_examples=60, deadline=None)
def test_cover_tree_finds_the_best_within_limits(seed, n, k, clustered):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-9, 10, (n, 5)) * (rng.integers(0, 2, (n, 1)) if clustered else 1)
    anchors, ids = rng.integers(-9, 10, (7, 5)), rng.permutation(n)
    low = rng.integers(-200, 100, (7, 2))
    high = low + rng.integers(0, 200, (7, 2))
    anchor, window, row, product = Search(CoverTree(vectors), ids, anchors, low, high, k, lambda a, r: (a + r) % 3 > 0).run()
    scores = anchors @ vectors.T
    want = {(a, w, r, scores[a, r]) for a in range(7) for w in range(2)
            for r in [r for r in np.lexsort((ids, -scores[a])) if low[a, w] <= scores[a, r] <= high[a, w] and (a + r) % 3][:k]}
    assert set(zip(anchor, window, row, product)) == want and len(anchor) == len(want)


def test_hard_negatives_equal_a_plain_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-5, 20, (300, 4))
    vectors[100:200] = vectors[0]
    rows = [(i, int(rng.integers(3)), v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, [1, 2, 3, 4], ""), (901, 1, None, ""), (902, 1, [1, None, 3, 4], ""), (None, 1, [1, 2, 3, 4], ""), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, score string")
    found = {tuple(r) for r in mine_hard_negatives(table, "vec_id % 10 = 0").collect()}
    want, labels = set(), np.array([r[1] for r in rows[:300]])
    for a in range(0, 300, 10):
        scores = vectors @ vectors[a]
        order = np.argsort(-scores, kind="stable")
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            want |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near, 1)}
    assert found == want and want
    assert mine_hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0
