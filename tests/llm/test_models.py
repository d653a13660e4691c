"""Learned and sampling operators: accuracy on unseen rows, exact round trips and odd rows, all made up here."""

import itertools
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqlake.llm.languages import UNKNOWN, detect_languages, held_out, train_languages
from aqlake.llm.neighbours import nearest_neighbours
from aqlake.llm.page_text import PageModel, PageTree, _features, extract_pages
from aqlake.llm.labelled_pages import PAGES
from aqlake.llm.segments import Segmenter, sample_segmentations
from aqlake.llm.token_totals import commit_batch, follow_documents, token_totals

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")


def test_language_on_held_out_documents(spark):
    rng = random.Random(2)
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "öß"], "zz": ["eau", "ou", "é", "ch"]}
    rows = []
    for i in range(900):
        lang = rng.choice(sorted(sounds))
        text = " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300)))
        rows.append((i, text, lang if i % 9 else None, lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = train_languages(docs, windows_per_language=150)
    found = detect_languages(docs, model).join(docs.select("doc_id", F.col("score").alias("truth")), "doc_id").where(held_out(F.col("doc_id")))
    assert found.agg(F.avg((F.col("lang_pred") == F.col("truth")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %% 34"), (None, "ka to"), (5, "ein " * 50_000)], "doc_id long, text string")
    answers = {r["doc_id"]: r for r in detect_languages(odd, model).collect()}
    assert [answers[i]["lang_pred"] for i in (1, 2, 3)] == [UNKNOWN] * 3 and answers[5]["lang_pred"] == "yy"
    assert all(0 <= r["score"] <= 1 for r in answers.values())
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert train_languages(unlabelled) is None
    assert detect_languages(odd, None).where(F.col("lang_pred") != UNKNOWN).count() == 0


def test_segmentations_restore_the_text(spark):
    texts = ["", None, "a", "The river, the  bridge\n\tand 木 🙂 naïve.", " lead and trail ", "x" * 50, "word " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, pieces string")
    rows = sample_segmentations(docs, PIECES, k=3).collect()
    assert all(r["restored"] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, sample_segmentations(docs.repartition(4), PIECES, k=3).collect()))
    for i in range(len(texts)):
        own = [tuple(r["pieces"]) for r in rows if r["doc_id"] == i]
        assert len(own) == len(set(own)) >= 1


def edges_at(segmenter, node):
    """Pieces at a node with the characters that they take, as the lattice has them."""
    return {tuple(segmenter._pieces(np.array([e])).tolist()): (int(segmenter.length[e]), float(segmenter.log_prob[e]))
            for e in range(segmenter.first[node], segmenter.first[node] + segmenter.count[node])}


def test_remembered_words_hold_the_encoding_of_whole_texts():
    draw = random.Random(3)
    texts = ["".join(draw.choice(" ab  ▁\n\té中🙂the<s>.") for _ in range(draw.choice([0, 1, 4, 12, 200]))) for _ in range(3000)]
    texts += [" ", "  ", "a ", " a", "▁", "x" * 300, "one two  three", "a\0b"]
    segmenter = Segmenter(PIECES)
    expected = segmenter.model.encode(texts)
    for _ in range(2):  # once new, once remembered
        for nodes, pieces in zip(segmenter.lattices(texts), expected):
            at = done = 0
            while at < len(nodes):
                edges = edges_at(segmenter, nodes[at])
                taken = next(n for n in (1, 2, 3, 4) if tuple(pieces[done:done + n]) in edges)
                at, done = at + edges[tuple(pieces[done:done + taken])][0], done + taken
            assert (at, done) == (len(nodes), len(pieces))


def test_marks_have_lattices_of_their_own_unless_a_piece_connects_them():
    # Made-up text, with most marks that pieces of the vocabulary connect with a word.
    texts = ["The end.\nThen (so), again: the end.", "a_{i} = x². $_b->__init__(self, \"_c\") .__d **_e_** _; ²_. ²,"]
    segmenter, whole = Segmenter(PIECES), Segmenter(PIECES)
    whole.apart = re.compile("(?s:.+)")
    for own, expected in zip(segmenter.lattices(texts), whole.lattices(texts)):
        assert len(own) == len(expected)
        for edges, others in zip((edges_at(segmenter, n) for n in own), (edges_at(whole, n) for n in expected)):
            assert edges.keys() == others.keys()
            assert [x for e in edges for x in edges[e]] == pytest.approx([x for e in edges for x in others[e]])
    assert {" end", ".\n", "Then", "."} <= set(segmenter.words)


def every_segmentation(segmenter, text):
    """All ways to spell a text with whole pieces, and the logarithm of each one's share of all weights."""
    ids = {segmenter.model.id_to_piece(i): i for i in range(segmenter.size) if not (segmenter.model.is_byte(i) or segmenter.model.is_control(i) or segmenter.model.is_unknown(i))}
    ways = [{(): 0.0}]
    for end in range(1, len(text) + 1):
        ways.append({(*path, ids[text[begin:end]]): weight + segmenter.weight[ids[text[begin:end]]]
                     for begin in range(end) if text[begin:end] in ids for path, weight in ways[begin].items()})
    whole = math.log(sum(map(math.exp, ways[-1].values())))
    return {path: weight - whole for path, weight in ways[-1].items()}


@pytest.mark.parametrize("text", ["inoran", "the", "on  the", "a song."])
def test_every_segmentation_can_be_drawn(text):
    segmenter = Segmenter(PIECES)
    expected = every_segmentation(segmenter, "▁" + text.replace(" ", "▁"))
    for seed in range(3):
        drawn = segmenter.sample(segmenter.lattices([text]), len(expected) + 1, [seed])[0]
        assert len(drawn) == len(expected)
        assert {tuple(p.tolist()): x for p, x, _ in drawn} == pytest.approx(expected)
        assert all(inclusion == 1 for _, _, inclusion in drawn)


def test_draws_without_replacement_follow_their_probabilities():
    segmenter = Segmenter(PIECES)
    nodes = segmenter.lattices(["the song"])[0]
    assert sum(math.exp(x) for _, x in edges_at(segmenter, nodes[0]).values()) == pytest.approx(1)
    firsts, both = {}, {}
    for seed in range(4000):
        drawn = segmenter.sample([nodes], 2, [seed])[0]
        assert len({tuple(p) for p, _, _ in drawn}) == 2
        for table, some in ((firsts, drawn[:1]), (both, drawn)):
            for pieces, log_prob, inclusion in some:
                count, _, weight = table.get(tuple(pieces), (0, 0, 0))
                table[tuple(pieces)] = (count + 1, log_prob, weight + 1 / inclusion)
    for count, log_prob, _ in firsts.values():
        assert count / 4000 == pytest.approx(math.exp(log_prob), abs=0.04)
    # Weighting by one over the inclusion chance gives each segmentation its share... of one draw each.
    common = max(both.values())
    assert common[2] / 4000 == pytest.approx(1, abs=0.1)


def test_main_text_of_pages(spark):
    model = PageModel(PAGES)
    body = "<h1>Ferry &amp; bridge</h1><p>First  <b>bold</b>\nwords.</p><p>So.</p>"
    wanted = "Ferry & bridge\nFirst bold words.\nSo."
    layouts = [f"<nav><a href=a>Home</a></nav><article>{body}</article><footer>© 2021</footer>",
               f"<div class=cookie-banner>We use cookies here.</div><div class='main-content'>{body}</div><div id=comments><p>I liked reading this one.</p></div>",
               f"<script>var a='<p>no</p>'</script><style>p{{}}</style><main>{body}<!-- no --></main><aside><p>See also these</p></aside>"]
    assert [model.main_text(x) for x in layouts] == [wanted] * 3
    odd = [None, "", "plain", "<p>open <div>next", "<" * 50, "</p></div>", "<article>" + "<p>word</p>" * 20_000 + "</article>"]
    rows = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(list(enumerate(odd)), "page_id long, html string")).collect()}
    assert [rows[i] for i in range(4)] == ["", "", "plain", "open\nnext"] and rows[6] == "\n".join(["word"] * 20_000)


@pytest.mark.parametrize(("html", "shown"), [
    ("<article><p hidden>no<p>One.<p>Two.</article>", "One.Two."),
    ("<ul><li style='display:none'>no<li>One.<li>Two.</ul>", "One.Two."),
    ("<div><div hidden><b>no</div><p>One.</p></div>", "One."),
    ("<section><span hidden>no</section><p>One.</p>", "One."),
    ("<html><head><title>no</title><meta charset=utf-8><p>One.</p>", "One."),
    ("<head><style>no</style>One.", "One."),
    ("<p>One <svg><g><title>no</title></g></svg><button><div>no</div></button>two.</p>", "One two."),
    ("<div><template><p>no</div>no</template>One.</div>", "One."),
])
def test_hidden_elements_end_like_others(html, shown):
    assert "".join(n.text for n in PageTree(html).nodes if n.tag == "#text") == shown


FILM = "The film follows a family over three winters, and the camera never leaves the valley in which they live. " * 4
OPINION = "<p>Great stuff, I liked it a lot and so did my sister!</p>"


@pytest.mark.parametrize(("body", "wanted"), [
    (f"<div class='reviews'><h1>A film</h1><p>{FILM}</p><p>Short.</p></div>", ["A film", FILM, "Short."]),
    (f"<div class='reviews'><h1>A film</h1><p>{FILM}</p><div class='comments'>{OPINION}</div></div>", ["A film", FILM]),
    (f"<article><p>{FILM}</p></article><div class='reviews'>{OPINION * 20}</div>", [FILM]),
    (f"<main><article><p>{FILM}</p></article><div class='reviews'>{OPINION}</div></main>", [FILM]),
    (f"<article><p>{FILM}</p><section id='discussion'><h2>Discussion</h2><p>{FILM}</p></section></article>", [FILM, "Discussion", FILM]),
    (f"<article><p>{FILM}</p><ul class='links'><li><a href='/a'>The first part</a></li><li>A book</li></ul></article>", [FILM, "The first part", "A book"]),
    (f"<article><p>{FILM}</p></article><div class='links'><ul><li><a href='/a'>Other films</a></li></ul></div>", [FILM]),
    (f"<div class='sidebar-layout'><article><p>{FILM}</p></article><aside><p>Ferry fares rise again.</p></aside></div>", [FILM]),
])
def test_text_and_neighbours_decide_what_names_mean(body, wanted):
    page = f"<body class='has-sidebar'><nav><ul><li><a href='/'>Home</a></li></ul></nav>{body}<footer><p>© 2020 River.</p></footer></body>"
    assert PageModel(PAGES).main_text(page).split("\n") == [" ".join(x.split()) for x in wanted]


@pytest.mark.parametrize("html", ["<div><p>One.</p><p>Two.</p></div>", f"<nav><a href='/'>Home</a></nav><article><p>{FILM}</p>End.</article>", "<p>One.", ""])
def test_marginals_equal_enumeration(html):
    model = PageModel(PAGES)
    nodes = PageTree(html).nodes
    sums = np.zeros((len(nodes), 2))
    for states in itertools.product((0, 1), repeat=len(nodes)):
        weight = -50.0 * states[0]
        for i, node in enumerate(nodes[1:], 1):
            weight += model.moves[states[node.parent]][states[i]]
            weight += states[i] * sum(model._odds(*feature) for feature in _features(node, nodes[node.parent].tag))
        sums[range(len(nodes)), states] += math.exp(weight)
    assert model.marginals(nodes) == pytest.approx((sums[:, 1] / sums.sum(1)).tolist())


def test_deeply_nested_pages_are_read_in_proportion():
    html = "<div>" * 50_000 + f"<p>{FILM}</p>" + "</div>" * 50_000
    start = time.process_time()
    assert PageModel(PAGES).main_text(html) == FILM.strip()
    assert time.process_time() - start < 30


def test_nearest_neighbours_find_nine_of_ten(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 24))
    points[100:400] = points[100]  # a large group of equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(points)]
    rows += [(5000, None, "x"), (5050, [0.0] * 24, "x"), (5100, [float("nan")] * 24, "x"), (5150, [None] * 24, "x"), (5200, [1.0], "x"), (5250, (points[7] * 1e200).tolist(), "x")]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest_neighbours(docs, F.col("vec_id") % 50 == 0, leaf_rows=200).collect()
    assert not {5000, 5050, 5100, 5150, 5200} & ({r["query_id"] for r in found} | {r["vec_id"] for r in found})
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = total = 0
    for query in range(0, 3000, 50):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        cosines = np.round(units @ units[query], 12)
        cosines[query] = -2
        best = np.argsort(-cosines, kind="stable")[:5]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(r["vec_id"] == 5250 or r["score"] == pytest.approx(cosines[r["vec_id"]]) for r in own)
        hits += len(set(best) & {r["vec_id"] for r in own})
        total += 5
    assert hits / total >= 0.9
    assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == 150), key=lambda r: r["rank"])] == [100, 101, 102, 103, 104]
    assert nearest_neighbours(docs.where("vec_id < 0"), F.col("vec_id") % 50 == 0).count() == 0


def totals(spark, store):
    return {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in token_totals(spark, store).collect()}


def test_token_totals_follow_signed_changes(spark, scratch_dir):
    schema = "doc_id long, source string, lang string, tokens long"
    first = spark.createDataFrame([(1, "a", "en", 10), (2, "a", "en", 5), (3, None, "de", 7), (3, None, "de", 7)], schema)
    assert token_totals(spark, scratch_dir).count() == 0
    assert commit_batch(spark, scratch_dir, "first", first, "v1")
    assert not commit_batch(spark, scratch_dir, "first", first, "v1")
    assert totals(spark, scratch_dir) == {("a", "en"): (2, 15), (None, "de"): (1, 7)}
    second = spark.createDataFrame([(1, "b", "en", 12), (2, "a", "en", None), (9, "a", "en", None), (4, "a", "en", 1)], schema)
    assert commit_batch(spark, scratch_dir, "second", second, "v1")
    assert totals(spark, scratch_dir) == {("b", "en"): (1, 12), ("a", "en"): (1, 1), (None, "de"): (1, 7)}


def test_token_totals_follow_a_table(spark, scratch_dir):
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    schema = "doc_id long, source string, lang string, text string"
    before = spark.createDataFrame([(1, "a", "en", "one two three"), (2, "a", "en", None), (3, "b", "en", "gone")], schema)
    after = spark.createDataFrame([(1, "a", "en", "one two"), (2, "c", "en", None), (4, "b", None, "new")], schema)
    found = {(r["source"], r["lang"], r["documents"], r["tokens"]) for r in follow_documents(before, scratch_dir, ranks, "v", "1").collect()}
    assert found == {("a", "en", 2, 3), ("b", "en", 1, 1)}
    found = {(r["source"], r["lang"], r["documents"], r["tokens"]) for r in follow_documents(after, scratch_dir, ranks, "v", "2").collect()}
    assert found == {("a", "en", 1, 2), ("c", "en", 1, 0), ("b", None, 1, 1)}
    # The first state comes back, as when old files are restored; looking twice changes nothing.
    for _ in range(2):
        found = {(r["source"], r["lang"], r["documents"], r["tokens"]) for r in follow_documents(before, scratch_dir, ranks, "v", "1").collect()}
        assert found == {("a", "en", 2, 3), ("b", "en", 1, 1)}
