"""Exact de-duplication of texts by skew-safe combining.

Equal texts meet in three steps, and each compares the full content, not just a
digest of it:

1. every task combines the equal texts it has read itself;
2. the tasks' survivors meet by digest and salt, so that a text which fills a
   third of the corpus is spread over many tasks;
3. the few winners of the salts meet by digest.

Documents then learn their group's result through the digest. Should two
different texts ever share a digest, the rows concerned are matched by content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.llm.frames import BLANKS, settle

SALTS = 16


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _combine(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.groupBy(*keys, "body").agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they are identical after :func:`normalised`; ``keep_id``
    is the smallest id of the group. Null texts are equal to empty ones. Rows
    that repeat the smallest id all have ``kept`` true, as do rows without an id
    in a group that has none. Other columns are not read, whatever their names.
    An empty table gives an empty result.
    """
    body = normalised(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("doc_id"), body.alias("body")).withColumn("digest", digest(F.col("body")))

    salted = texts.select("digest", (F.spark_partition_id() % SALTS).alias("salt"), "body",
                          F.col("doc_id").alias("first"), F.lit(1).cast("long").alias("rows"))
    winners = _combine(salted, "digest", "salt")
    groups = _combine(winners.repartition("digest"), "digest")
    repeated = settle(groups.groupBy("digest").agg(
        F.min("first").alias("keep_id"), F.sum("rows").alias("group_size"), F.count("*").alias("contents"),
    ).where("group_size > 1"))

    marks = texts.select("doc_id", "digest")
    alone = repeated.where("contents = 1").drop("contents")
    clashing = repeated.where("contents > 1").select("digest")
    if clashing.isEmpty():
        matched = marks.join(alone, "digest", "left")
    else:
        by_text = texts.join(clashing, "digest", "left_semi")
        exact = _combine(by_text.select("digest", "body", F.col("doc_id").alias("first"),
                                        F.lit(1).cast("long").alias("rows")), "digest")
        matched = marks.join(clashing, "digest", "left_anti").join(alone, "digest", "left").unionByName(
            by_text.join(exact, ["digest", "body"]).select(
                "digest", "doc_id", F.col("first").alias("keep_id"), F.col("rows").alias("group_size")))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return matched.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "digest")
