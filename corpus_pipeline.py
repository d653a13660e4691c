"""From raw documents to sampled token sequences for training, in five stages.

Each stage takes the documents that the one before has kept and is written as Parquet
before the next begins, so a failed stage can be repeated on its own. All stages but the
last return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.llm.exact_copies import exact_copies, normalised, sha256_hex
from aqlake.llm.fingerprints import near_copies
from aqlake.llm.frames import store
from aqlake.llm.languages import UNKNOWN, detect_languages, train_languages
from aqlake.llm.mixture import mix_sources
from aqlake.llm.segments import sample_segmentations
from aqlake.operators.joins import checked_broadcast
from aqlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, which are in no language.

    All others are in the language that the model finds likeliest, and stay. Without any
    labelled document no language can be learned; the same documents go then.
    """
    model = train_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The whole document travels as the id, which saves a join back to it. Numbers stand for names that need quotes.
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.select("text", F.struct("*").cast(docs.toDF(*names).schema).alias("doc"))
    found = detect_languages(rows, model, id_col="doc").where(F.col("lang_pred") != UNKNOWN)
    return found.select("doc_id.*").toDF(*docs.columns)


def _keep(docs: DataFrame, verdicts: DataFrame, content: Column) -> DataFrame:
    """Documents that stay by ``verdicts`` (``id, content, kept``, one for each document); of rows equal in both, one.

    ``content`` tells apart texts that share an id, as one of them may go and the other stay.
    """
    marks = store(verdicts.groupBy("id", "content").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), content.alias("own_content"))
    marked = rows.join(checked_broadcast(marks), F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_content") == F.col("content")), "left")
    single = marked.where("rows is null").select("doc.*")
    if marks.where("kept").isEmpty():
        return single
    return single.unionByName(marked.where("kept").dropDuplicates(["own_id", "own_content"]).select("doc.*"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    found = exact_copies(docs).where("group_size > 1").select(F.col("doc_id").alias("id"), F.col("digest").alias("content"), "kept")
    return _keep(docs, found, sha256_hex(normalised(F.col("text"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by close fingerprints."""
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    found = near_copies(docs.select(F.struct(F.col("doc_id").alias("id"), content.alias("content")).alias("doc_id"), "text"))
    return _keep(docs, found.select("doc_id.*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")), content)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target shares of all words."""
    changed = store(mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies <> 1"))
    times = F.coalesce(F.col("copies"), F.lit(1))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"))
    return rows.join(checked_broadcast(changed), F.col("own_id").eqNullSafe(F.col("doc_id")), "left").where(times > 0) \
        .select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled subword segmentations of each document."""
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("source mixing", mix),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
