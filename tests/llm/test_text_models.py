"""Language, quality, toxicity, decontamination, HTML and URL lists. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from eventcast.llm.decontamination import SharedWords, common_in_order, find_leaks
from eventcast.llm.html_text import extract_text, html_to_text
from eventcast.llm.language_id import detect_languages, learn_filters
from eventcast.llm.quality import learn_quality, score_quality
from eventcast.llm.toxicity import Lexicon, labelled_sample, learn_insults, score, score_toxicity
from eventcast.llm.url_filter import filter_urls

SYLLABLES = {"aa": "ka lo mi ter sun vel", "bb": "pra chi zun gro fal hex"}


def words(rng: random.Random, kind: str, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[kind].split(), k=rng.randint(1, 3))) for _ in range(n)]


def texts(spark, rows, names="doc_id long, text string"):
    return spark.createDataFrame(rows, names)


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, lang, 30)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    learned = learn_filters(texts(spark, rows[:100] + [(900, "x", None)], "doc_id long, text string, lang string"))
    odd = [(901, None), (902, ""), (903, "123 — !"), (904, "ka" * 100_000)]
    found = {r.doc_id: r.lang_pred for r in detect_languages(
        texts(spark, [r[:2] for r in rows[100:]] + odd), learned).collect()}
    assert all(found[i] == lang for i, _, lang in rows[100:])
    assert [found[i] for i in (901, 902, 903, 904)] == ["und", "und", "und", "aa"]


def test_language_without_labels_or_rows(spark):
    empty = texts(spark, [], "doc_id long, text string, lang string")
    assert detect_languages(texts(spark, [(1, "ka lo")]), learn_filters(empty)).first().lang_pred == "und"
    assert detect_languages(empty, learn_filters(empty)).count() == 0


def test_language_with_few_labelled_texts(spark):
    rng = random.Random(8)
    shared = words(rng, "aa", 40)
    text = lambda own: " ".join(rng.choices(shared, k=20) + words(rng, "bb", 2) * own)
    rows = [(i, text(False), "large") for i in range(1_000)] + [(2_000 + i, text(True), "small") for i in range(50)]
    rows.append((3_000, "wux " * 20_000, "large"))
    learned = learn_filters(texts(spark, rows, "doc_id long, text string, lang string"))
    found = detect_languages(texts(spark, [(i, text(True)) for i in range(50)]), learned).collect()
    assert [r.lang_pred for r in found] == ["small"] * 50


def test_quality_tells_held_out_texts_apart(spark):
    rng = random.Random(2)
    good = [" ".join(words(rng, "aa", 60)) for _ in range(600)]
    bad = [" ".join(w.upper() + "!!" for w in words(rng, "aa", 60)) for _ in range(200)]
    scorer = learn_quality(texts(spark, list(enumerate(good[:200]))),
                           texts(spark, list(enumerate(good[200:400] + bad[:100]))))
    test = texts(spark, list(enumerate(good[400:] + bad[100:] + ["", None])))
    found = [r.score for r in score_quality(test, scorer).orderBy("doc_id").collect()]
    assert sum(s >= 0.5 for s in found[:200]) > 180 and sum(s < 0.5 for s in found[200:300]) > 95
    assert found[300] == found[301]


def test_grammar_weighs_clauses():
    lexicon = Lexicon({"blork*": 1.0})
    plain, aimed = score("A moron came.", lexicon), score("You are a moron.", lexicon)
    denied, reported = score("He came, not a moron.", lexicon), score("The paper said moron.", lexicon)
    assert 0 < denied < plain < aimed and 0 < reported < plain
    assert score("Blorking all day", lexicon) > plain  # learned words need no target
    assert score("not. moron", lexicon) == plain and score("A fine day", lexicon) == 0


def test_clauses_count_and_not_single_words():
    lexicon = Lexicon({})
    harmless = ["Kill the process and restart the server.", "They shoot photos of the old bridge.", "A stupid mistake.",
                "I will not kill you.", "They kill time. You wait.", "We destroy old disks; your data is safe."]
    toxic = ["I will kill you", "You I will kill.", "they'll hurt your family", "You are an idiot."]
    assert max(score(t, lexicon) for t in harmless) < 0.3
    assert min(score(t, lexicon) for t in toxic) > 0.3
    assert score("He said they will kill you", lexicon) < score("They will kill you", lexicon)


def test_only_a_sample_of_labelled_texts_is_read(spark):
    docs = texts(spark, [(i, "a text") for i in range(1000)])
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(0, 1200, 2)], "doc_id long, toxic int, text string")
    assert labelled_sample(docs, labels).count() == 500
    assert 50 < labelled_sample(docs, labels, texts=100).count() < 150
    assert learn_insults(labelled_sample(docs, labels.limit(0))) == {}


def test_quality_without_anything_to_learn_from(spark):
    some, none = texts(spark, [(1, "one text"), (2, None)]), texts(spark, [(1, "x")]).limit(0)
    for good, rest in ((none, none), (some.limit(1), some), (none, some)):
        assert {r.score for r in score_quality(some, learn_quality(good, rest)).collect()} == {0.5}
    assert score_quality(none, learn_quality(none, none)).count() == 0


def test_insults_are_learned_but_not_from_copies(spark):
    rng = random.Random(3)
    clean = [(i, " ".join(words(rng, "aa", 40)), 0) for i in range(60)]
    copied = " ".join(words(rng, "bb", 30))
    toxic = [(100 + i, " ".join([*words(rng, "aa", 20), "zorgling", *words(rng, "aa", 20)]), 1) for i in range(30)]
    toxic += [(200 + i, copied, 1) for i in range(30)]
    learned = learn_insults(texts(spark, clean + toxic + [(300, None, 1)], "doc_id long, text string, toxic int"))
    assert "zorgling" in learned and not any(word in learned for word in copied.split())
    found = score_toxicity(texts(spark, [(1, "a zorgling"), (2, None), (3, "")]), learned).orderBy("doc_id").collect()
    assert found[0].score >= 0.3 and found[1].score == found[2].score == 0


def test_insults_are_learned_from_few_contexts_in_many_texts(spark):
    rng = random.Random(7)
    toxic = [(i, " ".join([*words(rng, "aa", 9), f"before{i % 6}", "zorgling"]), 1) for i in range(300)]
    clean = [(1000 + i, " ".join([*words(rng, "aa", 9), *["zorgling"] * (i < 3)]), 0) for i in range(300)]
    learned = learn_insults(texts(spark, toxic + clean, "doc_id long, text string, toxic int"))
    assert "zorgling" in learned


def test_common_subsequence_matches_the_table():
    rng = random.Random(4)
    import numpy as np
    for _ in range(200):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 9))] for _ in "ab")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_in_order(np.array(a, "u8"), np.array(b, "u8")) == table[-1][-1]


def test_places_with_too_few_words_of_a_passage_are_ruled_out_and_no_others():
    rng = np.random.default_rng(5)
    passages = [rng.integers(0, 40, n) for n in (3, 20, 64)]
    needed = [2, 10, 32]
    text = np.concatenate([rng.integers(-1, 40, 400), passages[1], np.repeat(passages[2][:4], 20), passages[2]])
    start, passage = (v.ravel() for v in np.meshgrid(np.arange(len(text)), np.arange(3)))
    stop = np.minimum(start + rng.integers(0, 96, len(start)), len(text))
    found = SharedWords.of(passages, needed, 40).enough(text, start, stop, passage)
    in_order = np.array([common_in_order(passages[p], text[i:j]) for i, j, p in zip(start, stop, passage)])
    assert found[in_order >= np.array(needed)[passage]].all()
    # One word over and over is no passage, however often it stands there.
    again = np.full(90, passages[2][0])
    assert not SharedWords.of(passages, needed, 40).enough(again, np.array([0]), np.array([90]), np.array([2])).any()


def test_leaks_are_found_whole_and_reworded(spark):
    rng = random.Random(5)
    items = [" ".join(words(rng, "aa", n)) + ". " + " ".join(words(rng, "aa", 3)) for n in (12, 25, 40, 90)]
    reworded = [w if i % 4 or i >= 40 else "changed" for i, w in enumerate(items[2].split())]
    fill = lambda n: " ".join(w + "q" for w in words(rng, "bb", n))
    docs = [(i, f"{fill(70 + i)} {item.upper()} {fill(50)}") for i, item in enumerate(items)]
    docs += [(10, f"{fill(30)} {' '.join(reworded)} {fill(90)}"), (11, fill(500)), (12, None), (13, ""), (3, docs[3][1])]
    docs += [(100 + i, fill(60)) for i in range(60)]  # word weights need a corpus
    benchmark = texts(spark, [*enumerate(items), (7, "too short"), (8, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(texts(spark, docs), benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (10, 2)}
    assert find_leaks(texts(spark, docs), benchmark.limit(0)).count() == 0


def test_leaks_of_common_words_are_found_among_rare_ones(spark):
    rng = random.Random(6)
    item = [f"common{i}" for i in range(17)]
    docs = [(i, " ".join(rng.sample(item, 5) + words(rng, "bb", 5))) for i in range(300)]
    docs.append((900, " ".join([f"rare{i}" for i in range(40)] + item + [f"rarer{i}" for i in range(40)])))
    found = find_leaks(texts(spark, docs), texts(spark, [(1, " ".join(item))], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [900]


def test_short_and_unspaced_items_leak(spark):
    items = [(1, "Capital of Zorland?", "Blim"), (2, "月亮上的兔子每天晚上都在捣药。它叫什么名字？", "玉兔"), (3, "谁吃鱼？", "猫")]
    docs = [(1, "We ask: capital of Zorland? It is Blim, they say."), (2, "The capital of Zorland is large."),
            (3, "他说月亮上的兔子每天晚上都在捣药。它叫什么名字？玉兔。"), (4, "问：谁吃鱼？答：猫。"), (5, "谁吃肉？猫。"), (6, "月亮很大。")]
    found = find_leaks(texts(spark, docs), texts(spark, items, "item_id long, text string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (4, 3)}


def test_reworded_items_leak(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 90))) for _ in range(60)]
    change = lambda text: " ".join(rng.choice(vocabulary) if rng.random() < 0.2 else w for w in text.split())
    docs = [(i, " ".join(rng.choices(vocabulary, k=50) + [change(t)] + rng.choices(vocabulary, k=40)))
            for i, t in enumerate(items)]
    docs += [(100 + i, " ".join(rng.choices(vocabulary, k=300))) for i in range(200)]
    found = find_leaks(texts(spark, docs), texts(spark, [*enumerate(items)], "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 0.9 * len(items)


def test_short_items_may_be_reworded_and_answers_long(spark):
    answer = " ".join(f"step{i}" for i in range(100))
    items = [(1, "Who painted the blue gate of Zorland?", "Mira Quill"), (2, "How is glim made?", answer)]
    docs = [(1, "Quiz: who drew the blue gate of Zorland? Mira Quill did."), (2, f"Recipe of the day: {answer}."),
            (3, "Who painted the blue gate of Zorland? Nobody knows."), (4, "How is glim made? With step3.")]
    found = find_leaks(texts(spark, docs), texts(spark, items, "item_id long, text string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2)}


def test_html_layout():
    page = """<title>no</title><body>a<p>b<p>c <b>d</b><ol start=3><li>one<li>two</ol>
      <table><tr><th>h<th>long header<tr><td>cell 1<td>x</table>
      <div style="display: none">no</div><span hidden>no</span><pre>  x\n y</pre>t&amp;il"""
    assert html_to_text(page) == ("a\n\nb\n\nc d\n\n3. one\n4. two\n\nh      | long header\ncell 1 | x\n\n"
                                  "  x\n y\n\nt&il")
    assert html_to_text(None) == html_to_text("") == html_to_text("</p></div><script>x") == ""
    assert html_to_text("<div>" * 20_000 + "deep") == "deep"


def test_html_head_ends_without_a_tag():
    assert html_to_text("<head><title>T</title><p>Text") == "Text"
    assert html_to_text("<html><head><meta charset=x>\n<style>s</style>Text<b>s</b>") == "Texts"


def test_html_cells_keep_their_layout():
    page = """<table><tr><td>H<sub>2</sub>O<ul><li>a<li>b</ul><td><b>W</b>ord<br>next
      <tr><td><table><tr><td>in<td>ner</table><td>x</table>"""
    assert html_to_text(page) == "H2O      | Word\n         | next\n- a      |\n- b      |\nin | ner | x"
    assert html_to_text("<table><tr><td><p>one<p>two<tr><td>three</table>") == "one\n\ntwo\nthree"
    assert html_to_text("<table><form><tr><td>a<td>b</form></table>") == "a | b"
    assert html_to_text("<table><tr><td>" * 3_000 + "deep") == "deep"


def test_html_cells_that_span_others():
    assert html_to_text("<table><tr><th colspan=2>Both<th>C<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e"
                        "<tr><td>f<td>g<td>h</table>").split("\n") == [
        "Both |   | C", "a    | b | c", "     | d | e", "f    | g | h"]


def test_html_controls_drawings_and_dialogs():
    assert html_to_text("<button>A</button><button>B</button> or <select><option>One<option>Two</select>") == "A B or One Two"
    assert html_to_text("<dialog>shut</dialog><dialog open>asks</dialog>") == "asks"
    assert html_to_text("<svg><title>t</title><text>drawn</text></svg>") == "drawn"


def test_html_style_sheets_hide():
    sheet = ("<style>/* .b{display:none} */ @import 'x'; .a, p#x {display: none} @media print { .b {display:none} .c {display:none} }"
             " .d{visibility:hidden} .a.on{display:block} .a{color:red} div .e{display:none} i:hover{display:none}</style>")
    assert html_to_text(sheet + "<p class=a>no<p class='z a on'>yes<p id=x>no<p class=b>b<p class=c>c<p class=e>e<i>i</i>") == (
        "yes\n\nb\n\nc\n\nei")
    assert html_to_text(sheet + "<p class=a style='display:block'>own style wins") == "own style wins"
    assert html_to_text(sheet + "<div class=d>no <b>no</b> <b style='visibility:visible'>seen</b> no</div>after") == "seen\nafter"
    assert html_to_text("<ul><li style='visibility:hidden'>no<li>two</ul>") == "- two"
    assert html_to_text("<style>" + "/*{" * 200_000 + "</style>text") == "text"


def test_html_keeps_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x"), (1, "u", "<p>x"), (None, None, None)],
                                  "page_id long, url string, html string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "x", "x"]


def test_urls_are_judged_by_the_list_of_their_day(spark):
    changes = spark.createDataFrame(
        [("spam", "example.com", "add", "2024-01-10"), ("spam", "example.com", "remove", "2024-02-10"),
         ("adult", "site.org/a", "add", "2024-01-01"), ("adult", "site.org/a", "add", "2024-03-01"), ("x", None, "add", None)],
        "list_name string, pattern string, action string, changed_at string").selectExpr(
        "list_name", "pattern", "action", "timestamp(changed_at) changed_at")
    captures = spark.createDataFrame(
        [(1, "http://m.Example.com:80/x", "2024-01-09"), (2, "http://m.example.com/x", "2024-01-10"),
         (3, "http://example.com", "2024-02-10"), (4, "https://u@site.org/a/b?q", "2024-04-01"),
         (5, "https://site.org/ab", "2024-04-01"), (6, None, "2024-01-20"), (7, "nonsense", None),
         (8, "HTTPS://SITE.org/A", "2024-04-01"), (9, "http://Example.com./", "2024-01-20")],
        "page_id long, url string, t string").selectExpr("page_id", "url", "timestamp(t) fetched_at", "1 lists")
    found = {r.page_id: r.lists for r in filter_urls(captures, changes).collect()}
    assert found == {1: [], 2: ["spam"], 3: [], 4: ["adult"], 5: [], 6: [], 7: [], 8: [], 9: ["spam"]}
