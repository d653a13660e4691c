"""Document operators against brute force, on small made-up rows with odd ones among them."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aqlake.llm.components import connected_components
from aqlake.llm.exact_copies import exact_copies
from aqlake.llm.fingerprints import close_fingerprints, fingerprint, near_copies
from aqlake.llm.mixture import mix_sources, source_targets
from aqlake.llm.repeats import SuffixIndex, remove_repeats
from aqlake.llm.shards import balanced_shards
from corpus_pipeline import keep_known_languages

# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, digest string, size long, key string"


def table(spark, texts, sources=None):
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, s, None, "x", -1, None) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared passages, edits, odd white space, letters of several bytes, none."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(60), prose(150)
    out = [prose(rng.randint(1, 200)) for _ in range(25)]
    out += [base] * 4 + [base.replace(" ", "\n", 3)] + [base[:i] + "X" + base[i + 1:] for i in (40, 300, 301)]
    out += [prose(30) + passage + prose(40) for _ in range(6)] + [passage * 3, "ab" * 300, "a" * 201, "a" * 200, "a" * 199]
    return out + [None, "", " ", "\t\n", "One", "one", "A  B", "a b", prose(4000)]


def test_exact_copies(spark, texts):
    found = {r["doc_id"]: r for r in exact_copies(table(spark, texts)).collect()}
    same = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(same):
        group = [j for j, other in enumerate(same) if other == text]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (group[0], len(group), group[0] == i)
        assert found[i]["digest"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_compare_content_when_digests_clash(spark):
    docs = table(spark, ["ab", "cd", "ab", "efg", "cd", "cd"])
    found = exact_copies(docs, digest=lambda text: F.length(text).cast("string")).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == {0: (0, 2), 1: (1, 3), 2: (0, 2), 3: (3, 1), 4: (1, 3), 5: (1, 3)}


def test_unlabelled_documents_stay_if_they_have_a_letter(spark):
    docs = table(spark, ["The river.", None, "", "12 %% 34", "木", "é"])
    assert sorted(r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()) == [0, 4, 5]


def test_fingerprint_of_every_bit(texts):
    for text in texts[:40]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode() if text is not None else None) == wanted


def smallest_reachable(n, near):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in near:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    return root


def smallest_members(links):
    """The smallest member of each node's component."""
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    least = {}
    for node, root in roots.items():
        least[root] = min(node, least.get(root, node))
    return {node: least[root] for node, root in roots.items()}


def test_links_of_close_fingerprints_match_all_pairs(spark):
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(60):  # chains and clusters of changed bits, some within one 16-bit block
        at, low = rng.getrandbits(64), rng.choice((0, 16, 48))
        for _ in range(6):
            prints.add(at)
            for bit in rng.sample(range(low, low + 16) if rng.random() < 0.5 else range(64), rng.randint(1, 5)):
                at ^= 1 << bit
    prints = sorted(np.array(sorted(prints), np.uint64).view(np.int64).tolist())
    links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = smallest_members(links)
    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert [roots.get(p, p) for p in prints] == [prints[i] for i in smallest_reachable(len(prints), near)]


def test_near_copies(spark, texts):
    found = {r["doc_id"]: r for r in near_copies(table(spark, texts)).collect()}
    prints = [found[i]["print"] for i in range(len(texts))]
    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert [found[i]["component_id"] for i in range(len(texts))] == smallest_reachable(len(texts), near)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = smallest_members(spark.createDataFrame(links, "a long, b long"))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}


def without_repeats(texts):
    texts = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        yield len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("batches", [1, 3, 4])
def test_repeated_passages(spark, texts, batches):
    found = {r["doc_id"]: tuple(r)[1:4] + (bytes(r["kept"]),) for r in remove_repeats(table(spark, texts), batches).collect()}
    assert [found[i] for i in range(len(texts))] == list(without_repeats(texts))


def test_suffix_arrays_merge_as_they_double(spark):
    index, sizes = SuffixIndex(), []
    for batch in range(5):
        index.add(spark.createDataFrame([(batch, 1, 1, 0), (batch, batch, 2, 0)], "key long, core long, whole long, place long"))
        sizes.append([size for size, _ in index.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert {(r["core"], r["whole"]): (r["rows"], r["kinds"]) for r in index.alike().collect()} == {(1, 1): (5, 2), (1, 2): (1, 2)}


def test_shards(spark, texts):
    rows = sorted(balanced_shards(table(spark, texts), 7).collect(), key=lambda r: r["doc_id"])
    sizes = [len((t or "").encode()) + 16 for t in texts]
    assert [(r["size"], r["text_crc32"]) for r in rows] == [(s, zlib.crc32((t or "").encode())) for s, t in zip(sizes, texts)]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for shard in range(7):
        members = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in members] == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - sum(sizes) / 7) <= max(sizes)


def test_source_targets_share_out_what_limits_cut_off(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), (None, 400), ("c", 90)], "source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # Weights a 5, b 2, c 1, null 5; a stops at 30; 570 words are left for eight shares.
    assert found == pytest.approx({"a": 30.0, "b": 142.5, "c": 71.25, None: 356.25})


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(1)
    texts = [" ".join("w" * rng.randint(1, 60)) for _ in range(900)] + [None, "", "\n"]
    sources = [rng.choice(["a", "b", "c", "d", None]) for _ in texts]
    docs = table(spark, texts, sources)
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)
    assert len(rows) == len(texts) and all(r["size"] == len((texts[r["doc_id"]] or "").split()) for r in rows)
    assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3 for r in rows)
    for source in set(sources):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 30


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    for job in (exact_copies, near_copies, remove_repeats, mix_sources, lambda d: balanced_shards(d, 3)):
        assert job(none).collect() == []


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d " * 60), (None, "e f g h " * 60), (1, "one text"), (1, "one text")]
    docs = spark.createDataFrame([(*row, "a") for row in rows], "doc_id long, text string, source string")
    for job in (exact_copies, near_copies, remove_repeats, mix_sources, lambda d: balanced_shards(d, 3)):
        assert job(docs).count() == 4
