"""The pipeline's stages on made-up documents with odd rows, and all of them together."""

import collections
import random

import pytest

import corpus_pipeline as pipeline

# Columns that the stages use themselves, and one with a dot.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies int, _copies int, id string, content string, kept boolean, rows long, doc string, `a.b` int"
FILL = (1, 2, 3, "x", "y", False, 5, "z", 6)


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, *FILL) for i, text, lang, source in rows], SCHEMA)


def left(found, docs):
    """Ids and texts that are left; every column is as it was."""
    assert found.schema == docs.schema
    rows = found.collect()
    assert all(tuple(r)[4:] == FILL for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_one_of_equal_documents_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "other"), (2, "a  b"), (2, "own"), (None, "own"), (None, "none"), (3, None), (4, "")]
    docs = table(spark, [(i, t, None, None) for i, t in rows])
    assert left(pipeline.drop_exact_copies(spark, docs, ""), docs) == sorted([(1, "a b"), (1, "other"), (2, "own"), (None, "none"), (3, None)], key=str)


def test_one_of_nearly_equal_documents_stays(spark):
    rng = random.Random(9)
    prose = [" ".join(rng.choices(["river", "stone", "bridge", "light", "cloud", "field", "north", "quiet"], k=600)) for _ in range(3)]
    rows = [(5, prose[0]), (4, prose[0].upper()), (4, prose[1]), (7, prose[1]), (8, prose[2]), (8, prose[2])]
    docs = table(spark, [(i, t, None, None) for i, t in rows])
    assert left(pipeline.drop_near_copies(spark, docs, ""), docs) == sorted([(4, prose[0].upper()), (4, prose[1]), (8, prose[2])])


def test_mixing_repeats_and_drops_whole_documents(spark):
    docs = table(spark, [(i, "word " * (i % 7), None, "abc"[i % 3]) for i in range(90)])
    found = collections.Counter(i for i, _ in left(pipeline.mix(spark, docs, ""), docs))
    assert max(found.values()) > 1 and len(found) < 90


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES], ids=[n.replace(" ", "-") for n, _ in pipeline.STAGES])
def test_stages_accept_empty_tables(spark, stage):
    assert stage(spark, table(spark, [(1, "x", "y", "z")]).where("doc_id < 0"), "").collect() == []


def test_all_stages(spark, tmp_path):
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ar"]}
    rng, rows = random.Random(2), []
    for i in range(240):
        lang = rng.choice(sorted(sounds))
        rows.append((i, " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 80))), lang if i % 5 else None, "ab"[i % 2]))
    rows += [(1000 + i, rows[i][1], None, "a") for i in range(20)] + [(2000, "12 %% 34", None, "a"), (2001, None, None, "b"), rows[3]]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in found}
    assert ids <= set(range(240)) and len(ids) > 120
    assert all(r["restored"] and r["sample"] in (1, 2) for r in found)
