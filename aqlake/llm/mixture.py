"""Mix sources to target weights with pivotal dependent rounding.

Each source has a target, in words. Its documents are to be taken
``target / source size`` times each: a whole number of copies and a fraction. The
fractions are rounded so that the source's total stays put: two documents at a time,
words move at random from one to the other until one of the two is taken fully or
not at all. Expected copies are unchanged by each move.

Documents are rounded in small groups; each group leaves at most one document with a
fraction, and these residuals are combined in a reduction tree up to one per source.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.llm.frames import WORD, running_totals, settle
from aqlake.operators.joins import checked_broadcast

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP_ROWS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source: ``source, docs, source_size, target``.

    Sources in code point order, null last, get the weights in turn and share all
    words in their proportion. No target passes ``most`` times its source's size; what
    is cut off goes to the other sources by weight. That makes each target the lesser
    of its limit and ``level * weight``; the level follows from running totals over the
    sources in the order in which they reach their limits.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"),
                                          F.lit(1).cast("long").alias("one"))
    sources = sources.withColumn("no_name", F.col("source").isNull())
    ranked = running_totals(sources, ["no_name", "source"], {"place": "one"})
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limits = settle(ranked.withColumn("weight", weight).withColumn("limit", (F.col("source_size") * most).cast("double"))
                    .withColumn("full_at", F.col("limit") / F.col("weight")))
    words, shares = limits.agg(F.sum("source_size"), F.sum("weight")).first()
    filled = running_totals(limits, ["full_at", "place"], {"limits_before": "limit", "weights_before": "weight"})
    level = (F.lit(float(words or 0)) - F.col("limits_before")) / (F.lit(float(shares or 1)) - F.col("weights_before"))
    reached = filled.withColumn("level", level).where("level <= full_at").agg(F.min_by("level", F.struct("full_at", "place"))).first()[0]
    target = F.least(F.col("limit"), F.col("weight") * F.lit(float(reached or 0.0)))
    return limits.select("source", "docs", "source_size", target.alias("target"))


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Round one group's fractions; at most one document keeps a fraction."""
    # Large documents first: they settle among themselves, and what is left over is small.
    rows = rows.sort_values(["size", "draw"], ascending=False, kind="stable").reset_index(drop=True)
    size, part, copies = rows["size"].to_numpy(float), rows["part"].to_numpy(float).copy(), rows["copies"].to_numpy().copy()
    draws = (rows["draw"].to_numpy().astype(np.uint64) >> np.uint64(11)).astype(float) / 2.0**53
    held = -1
    for i in np.flatnonzero(part > 0):
        if held < 0:
            held = i
            continue
        up = min(size[held] * (1 - part[held]), size[i] * part[i])
        down = min(size[held] * part[held], size[i] * (1 - part[i]))
        moved = up if draws[i] * (up + down) < down else -down
        part[held] += moved / size[held]
        part[i] -= moved / size[i]
        for j in (held, i):
            if min(part[j], 1 - part[j]) * size[j] < 1e-6:
                copies[j] += round(part[j])
                part[j] = 0.0
        held = next((j for j in (held, i) if part[j] > 0), -1)
    return rows.assign(part=part, copies=copies)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``doc_id, source, size, source_size, target, copies,
    taken``. Sizes are words; ``taken`` is ``copies * size``, with at most ``most``
    copies. A source's taken words miss its target by at most half of one document. Draws
    depend on the seed, id and size alone, so reruns agree. Null texts have no words;
    documents without words are taken once if their source's are taken at least once
    on average, else not. Null sources form one source, null ids are allowed, repeated
    rows are taken independently. An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    sizes = settle(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")))
    targets = settle(source_targets(sizes, weights, most)).withColumnRenamed("source", "of")
    most_docs = targets.agg(F.max("docs")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rows = sizes.join(checked_broadcast(targets), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", rate.alias("rate"),
        F.xxhash64("doc_id", "size", F.lit(seed)).alias("draw"), F.col("docs"))
    whole = F.least(F.floor("rate"), F.lit(most)).cast("long")
    rows = rows.withColumn("copies", F.when(F.col("size") > 0, whole).otherwise((F.col("rate") >= 1).cast("long"))) \
        .withColumn("part", F.when((F.col("size") > 0) & (F.col("copies") < most), F.col("rate") - whole).otherwise(F.lit(0.0))) \
        .withColumn("branch", F.pmod(F.xxhash64("draw", F.lit(1)), F.ceil(F.col("docs") / GROUP_ROWS)).cast("long")) \
        .drop("docs", "rate")
    schema = f"doc_id {id_type}, source string, size long, source_size long, target double, draw long, copies long, part double, branch long"
    groups = math.ceil(most_docs / GROUP_ROWS)
    done = []
    while True:
        rounded = settle(rows.select("doc_id", "source", "size", "source_size", "target", "draw", "copies", "part", "branch")
                         .groupBy("source", "branch").applyInPandas(_round_group, schema))
        done.append(rounded.where("part = 0"))
        rows = rounded.where("part > 0").withColumn("branch", F.expr(f"branch div {GROUP_ROWS}"))
        if groups <= 1:
            break
        groups = math.ceil(groups / GROUP_ROWS)
    # At most one document of each source still has a fraction: the nearer side keeps the miss smallest.
    done.append(rows.withColumn("copies", F.col("copies") + (F.col("part") >= 0.5).cast("long")))
    mixed = done[0]
    for more in done[1:]:
        mixed = mixed.unionByName(more)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
