"""Line, near and exact dedup and BPE against plain versions of themselves. Texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from eventcast.llm import queries
from eventcast.llm.byte_bpe import SPLIT, PrefixTable, Vocabulary, encode_documents
from eventcast.llm.components import connected_components
from eventcast.llm.exact_dedup import exact_duplicates
from eventcast.llm.line_dedup import drop_repeated_lines
from eventcast.llm.quotient_filter import QuotientFilter
from eventcast.llm.simhash import fingerprint, groups_within, links, near_duplicates
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def vocabulary():
    with open(queries.rank_file(), "rb") as file:
        return Vocabulary.parse(file.read())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_documents_without_labels_or_ids(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} it is", None), (None, "a clean text", None), (1, "123", None), (2, None, None)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identified(spark, corpus, str(tmp_path))
    assert kept.count() == 2
    assert [r.text for r in corpus_pipeline.decontaminated(spark, kept, str(tmp_path)).collect()] == ["a clean text"]


def test_stages_take_columns_named_like_their_own(spark, tmp_path):
    names = ["score", "lang_pred", "n_lines", "kept_text", "n_dropped", "_row", "fingerprint", "component_id", "leak"]
    line = "a line that stands in several documents"
    rows = [(i, f"der Hund und die Katze {i}\n{line}" if i % 2 else f"the dog and the cat {i}\n{line}", "de" if i % 2 else None if i == 8 else "en", 0,
             *range(len(names))) for i in range(9)]
    corpus = spark.createDataFrame(rows, f"doc_id long, text string, lang string, n_chars int, {', '.join(f'{n} int' for n in names)}")
    spark.createDataFrame([(1, "x " * 20)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.identified(spark, corpus, str(tmp_path))
    assert {r.doc_id: r.lang for r in kept.collect()}[8] == "en"
    kept = corpus_pipeline.without_repeated_lines(spark, kept, str(tmp_path))
    assert {r.n_chars for r in kept.where("doc_id < 8").collect()} == {21, 24}
    for stage in (corpus_pipeline.one_of_near_duplicates, corpus_pipeline.decontaminated):
        kept = stage(spark, kept, str(tmp_path))
    assert kept.columns == corpus.columns and {tuple(r)[4:] for r in kept.collect()} == {tuple(range(len(names)))}


def docs(spark, rows):
    """Rows with extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, pos int, fingerprint string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (queries.documents_without_repeated_lines, queries.DOCUMENTS_WITHOUT_REPEATED_LINES_SQL),
    (queries.exact_duplicate_documents, queries.EXACT_DUPLICATE_DOCUMENTS_SQL)])
def test_query_matches_sql(spark, folder, query, sql):
    root = os.path.join(data_root(), folder)
    names = query(spark, root).columns
    assert_same(query(spark, root), f"SELECT {', '.join(names)} FROM ({sql})", root)


def test_repeated_lines_with_odd_rows(spark):
    line = "A line of more than twenty letters"
    rows = [(1, f"{line}\nown"), (2, f" {line.upper()} \n"), (3, f"{line}\n{line}"), (4, None), (None, line), (4, "")]
    found = {(r.doc_id, r.kept_text) for r in drop_repeated_lines(docs(spark, rows), keep=("pos",)).collect()}
    assert found == {(1, "own"), (2, ""), (3, f"{line}\n{line}"), (4, ""), (None, "")}
    assert drop_repeated_lines(docs(spark, [])).count() == 0


def test_fingerprint_by_definition():
    def plain(text):
        found = text.encode().lower().split()
        shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    for text in ["", " \t", "one", "One two", "a b c d a b c d", "É É é x y", "w " * 5000]:
        assert fingerprint(text) == plain(text)


def test_links_connect_what_all_pairs_would(spark):
    rng = random.Random(1)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(8):
            values.add(at := at ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    values = np.array(sorted(values), np.uint64)
    want = {frozenset(g.tolist()) for g in groups_within(values, 3)}
    plain = {frozenset({int(v)}) for v in values}
    for i, a in enumerate(values.tolist()):
        for b in values[:i].tolist():
            if (a ^ b).bit_count() <= 3:
                x, y = (next(g for g in plain if v in g) for v in (a, b))
                plain = plain - {x, y} | {x | y}
    assert want == plain
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    roots = {r.vertex: r.root for r in connected_components(links(rows)).collect()}
    found = {}
    for v in values.view(np.int64).tolist():
        found.setdefault(roots.get(v, v), set()).add(v % (1 << 64))
    assert {frozenset(g) for g in found.values()} == plain


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    roots = {r.vertex: r.root for r in connected_components(edges).collect()}
    assert {roots.get(i, i) for i in range(301)} == {0} and roots[901] == 900


def test_near_duplicates_with_odd_rows(spark):
    rows = [(3, None), (1, " "), (5, "a b c"), (5, "a b c"), (None, "A  b C"), (9, "z" * 200_000)]
    found = sorted(((r.doc_id or 0, r.component_id) for r in near_duplicates(docs(spark, rows)).collect()))
    assert found == [(0, 5), (1, 1), (3, 1), (5, 5), (5, 5), (9, 9)]
    assert near_duplicates(docs(spark, [])).count() == 0


@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5), max_size=30), max_size=4))
@settings(max_examples=100, deadline=None)
def test_quotient_filters_merge_without_loss(parts):
    merged = QuotientFilter.merge([QuotientFilter.from_bytes(**QuotientFilter.build(np.array(p, np.uint64)).to_bytes())
                                   for p in [[], *parts]])
    values, counts = np.unique(np.array(sum(parts, []), np.uint64), return_counts=True)
    assert merged.fingerprints().tolist() == values.tolist() and merged.counts.tolist() == counts.tolist()


def test_exact_duplicates_with_odd_rows(spark):
    rows = [(4, None), (2, ""), (7, "a\t b"), (6, "a b"), (None, "a  b"), (8, "a"), (8, "a")]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs(spark, rows)).collect()}
    assert found == {(4, 2, 2, False), (2, 2, 2, True), (7, 6, 3, False), (6, 6, 3, True), (None, 6, 3, False), (8, 8, 2, True)}
    assert exact_duplicates(docs(spark, [])).count() == 0


PIECES = st.lists(st.sampled_from(["a", "aa", " ", "the", "é", "\n", "!!", "ing", "0", "\U0001f642", "th", "x"]), max_size=20).map("".join)


@given(PIECES, PIECES, PIECES, st.data())
@settings(max_examples=300, deadline=None, suppress_health_check=list(__import__("hypothesis").HealthCheck))
def test_appends_and_edits_equal_encoding_anew(vocabulary, reference, text, more, new, data):
    table = PrefixTable(vocabulary, text.encode())
    assert table.tokens() == (reference.encode_ordinary(text) if text else [])
    table.append(more.encode())
    whole = text + more
    i, j = sorted(data.draw(st.tuples(st.integers(0, len(whole)), st.integers(0, len(whole)))))
    table.replace(len(whole[:i].encode()), len(whole[:j].encode()), new.encode())
    edited = whole[:i] + new + whole[j:]
    assert table.data == edited.encode()
    assert table.tokens() == (reference.encode_ordinary(edited) if edited else [])


def test_an_edit_costs_only_its_surroundings(vocabulary):
    table = PrefixTable(vocabulary, b"the thing in the ring " * 500)
    assert table.replace(5000, 5003, b"xyz") < 1000


def test_encoding_equals_the_library_and_decodes(spark, vocabulary):
    with_split = tiktoken.Encoding("split", pat_str=SPLIT.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rows = [(1, None), (2, ""), (3, "It's <|endoftext|> 42  café\n\n \U0001f642!"), (3, "x" * 3000), (None, " a ")]
    for row in encode_documents(docs(spark, rows), queries.rank_file()).collect():
        text = next(t or "" for i, t in rows if with_split.encode_ordinary(t or "") == row.token_ids)
        assert bytes(row.decoded) == text.encode()


def test_pipeline_keeps_clean_documents(spark, sf001):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, sf001).collect()}
    near = {r.doc_id for r in near_duplicates(queries.table(spark, sf001, "documents")).where("doc_id = component_id").collect()}
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, sf001).collect()}
    assert not leaks & found.keys() and len(near - leaks - found.keys()) < 0.05 * len(near)
    assert all(r.n_tokens == len(r.token_ids) for r in found.values())
