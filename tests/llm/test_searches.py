"""Top products, spelling variants and token alignment against brute force, on small made-up rows."""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from aqlake.llm import queries, top_products
from aqlake.llm.alignment import align, align_tokens, link_strength
from aqlake.llm.frames import store
from aqlake.llm.spelling import near_words, word_counts


@pytest.mark.parametrize("block", [10_000, 7])
def test_largest_products_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(top_products, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(top_products, "QUERIES_PER_BLOCK", max(1, block // 3))
    rng = random.Random(2)
    rows = []
    for i in range(60):  # many ties, negative weights, very frequent and rare terms, none at all
        terms = [0] * (rng.random() < 0.8) + rng.sample(range(1, 12), rng.randint(0, 4)) + [10**6 + i % 3] * (i % 10 == 0)
        rows.append((i - 5, terms, [rng.randint(-3, 3) for _ in terms], "x"))
    odd = [(None, [0], [9], "x"), (90, None, [9], "x"), (91, [0, None], [9, 9], "x"), (92, [0], None, "x"), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "id long, terms array<int>, weights array<long>, score string")
    found = collections.defaultdict(list)
    for r in top_products.top_products(vectors, F.col("id") % 4 == 0, k=6).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["id"], r["score"]))
    maps = {i: dict(zip(terms, weights)) for i, terms, weights, _ in rows}
    for query in (i for i in maps if i % 4 == 0):
        scores = [(i, sum(w * maps[query].get(t, 0) for t, w in own.items())) for i, own in maps.items() if i != query]
        assert found.pop(query) == sorted(scores, key=lambda s: (-s[1], s[0]))[:6]
    assert not found


def test_largest_products_of_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1], [2]), (1, [1], [3])], "id int, terms array<int>, weights array<long>")
    assert [tuple(r) for r in top_products.top_products(vectors, F.col("id") == 0).collect()] == [(0, 1, 1, 6)]
    assert top_products.top_products(vectors, F.lit(False)).collect() == []
    assert top_products.top_products(vectors.where("id > 5"), F.lit(True)).collect() == []


def test_components_become_whole_numbers(spark, tmp_path):
    rows = [(0, [0.5, -0.001, 0.0]), (1, [1.0, 1.0, 1.0]), (2, [float("nan"), 1.0, 1.0]), (3, None), (4, [None, 1.0, 1.0]), (5, [0.0, 0.0, 0.0]), (6, [float("inf"), 0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.largest_products(spark, str(tmp_path))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 128 * 256 - 256), (0, 2, 5, 0)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_match_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 6))) for _ in range(250)} | {"aaaaaa", "aaaaaaa", "aaaaa", "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500}
    found = [(r["word"], r["near"]) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a, b in itertools.permutations(words, 2) if one_edit(a, b)}


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße straße, STRAßE!", "Ärger ärger ÀÀÀÀÀÀ", None, "", "short " * 9, "1river2river-river_river\nriver rivers"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n string")
    assert {tuple(r) for r in word_counts(docs, 5, 3).collect()} == {("straße", 3), ("short", 9), ("river", 5)}


def test_overlaps_of_token_ends():
    rng = random.Random(6)
    for _ in range(300):
        stop = rng.randint(1, 60)
        ends = [sorted({*(x for x in range(1, stop) if rng.random() < chance), stop}) for chance in (rng.choice((0.3, 0.95, 1)), rng.choice((0.3, 0.95, 1)))]
        spans = [list(zip([0, *own], own)) for own in ends]
        wanted = [(i, j, b[1] == a[1]) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1]) if max(a[0], b[0]) < min(a[1], b[1])]
        assert list(zip(*(x.tolist() for x in align(*(np.array(own, np.int64) for own in ends))))) == wanted


TEXTS = ["The river rises.", "The river rises.", "don't  stop\n\n now", None, "", " ", "Größe 木 \U0001f30a\x00", "a▁b", "<|endoftext|> <s> [PAD]", "ﬁ é", "x" * 5000, "The river the river " * 40]


def test_token_alignment(spark):
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # how byte-level vocabularies write bytes: these as themselves, others from 256 on
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}

    def tokens(text):
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
        return (a, b) if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode() else ([], [])

    wanted, links = {}, {}
    for n, text in enumerate(TEXTS):
        sides = tokens(text) if text else ([], [])
        ends = [list(itertools.accumulate(len(x) for _, x in side)) for side in sides]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[",".join(str(i) for (i, _), end in zip(side, own) if low < end <= high) for side, own in zip(sides, ends)] for low, high in zip([0, *cuts], cuts)]
        links[n] = [(a[0], b[0]) for a, x in zip(sides[0], ends[0]) for b, y in zip(sides[1], ends[1]) if max(x - len(a[1]), y - len(b[1])) < min(x, y)]
        wanted[n] = (len(sides[0]), len(sides[1]), len(cuts), ";".join("|".join(g) for g in groups))
    count = collections.Counter(pair for own in links.values() for pair in set(own))
    highest = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    assert {r["doc_id"]: tuple(r)[1:5] for r in aligned.collect()} == wanted
    assert wanted[7][0] == 0 < wanted[8][0]
    found = {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in link_strength(store(aligned)).collect()}
    assert found == {n: (len(own), sum(count[p] == highest[p[0]] for p in own), sum(count[p] for p in own)) for n, own in links.items()}
    assert link_strength(store(aligned.where("n_a < 0"))).collect() == []


def test_digests_of_aligned_documents(spark, tmp_path):
    spark.createDataFrame([(1, "The river"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in queries.token_alignment(spark, str(tmp_path)).collect()}
    assert found[1].asDict().keys() == {"doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"}
    assert tuple(found[2]) == (2, 0, 0, 0, 0, 0, 0, "")
    first, second = (tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
                     sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    text = ";".join(f"{a}|{b}" for a, b in zip(first.encode(" The river").ids, second.encode("The river"), strict=True))
    assert found[1]["groups_sha256"] == hashlib.sha256(text.encode()).hexdigest()
