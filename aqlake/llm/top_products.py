"""Exact search for the largest inner products of sparse vectors, one term at a time.

Vectors are kept in blocks as postings: for each term, which rows have it and with what
weight. A query adds its weight times each posting to an array with one score per row of
the block, term after term. Every row has a score then, so the best few are picked from
the array itself, and the picks of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqlake.llm.frames import settle

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024


def _flat(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, first entry of each row, terms and weights of one packed block."""
    ids, terms, weights = block.column("rows").combine_chunks().flatten().flatten()
    sizes = terms.value_lengths().to_numpy()
    return ids.to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(sizes))), terms.flatten().to_numpy(), weights.flatten().to_numpy()


def postings(starts: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Rows and weights of each term. A term that most rows have is stored for all of them."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.argsort(terms, kind="stable")
    names, first = np.unique(terms[order], return_index=True)
    found = {}
    for name, own in zip(names.tolist(), np.split(order, first[1:])):
        if 2 * len(own) > len(starts) - 1:
            full = np.zeros(len(starts) - 1, np.int64)
            full[rows[own]] = weights[own]
            found[name] = slice(None), full
        else:
            found[name] = rows[own], weights[own]
    return found


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[:k - len(above)]))


def search(queries: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """The k best rows, or one more, of one block for each query of another."""
    ids, starts, terms, weights = _flat(held)
    index = postings(starts, terms, weights)
    asking, q_starts, q_terms, q_weights = _flat(queries)
    found = []
    for n, own in enumerate(asking.tolist()):
        scores = np.zeros(len(ids), np.int64)
        entries = slice(q_starts[n], q_starts[n + 1])
        for term, weight in zip(q_terms[entries].tolist(), q_weights[entries].tolist()):
            if term in index:
                rows, values = index[term]
                scores[rows] += weight * values
        best = best_rows(scores, k + 1)
        best = best[ids[best] != own]  # a row isn't an answer to its own query
        found.append((np.full(len(best), n), best, scores[best]))
    query, best, scores = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query_id": pa.array(asking[query]), "id": pa.array(ids[best]), "score": pa.array(scores)})


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "id", terms_col: str = "terms", weights_col: str = "weights") -> DataFrame:
    """The k rows with the largest inner product for each row that ``is_query`` selects: ``query_id, rank, id, score``.

    A vector is two arrays of equal length, whole numbers both: its terms, each once, and
    their weights. Every other row is compared, so rows without a common term score 0 and can be among the
    answers. Ties go to the smaller id. Ids are whole numbers; rows that repeat one are one
    row. Rows with a null id, array or element take no part. Scores must fit 64 bits.
    """
    whole = F.forall(terms_col, lambda x: x.isNotNull()) & F.forall(weights_col, lambda x: x.isNotNull()) & (F.size(terms_col) == F.size(weights_col))
    rows = vectors.where(F.col(id_col).isNotNull() & whole).select(
        F.col(id_col).cast("long").alias("id"), F.col(terms_col).cast("array<int>").alias("terms"), F.col(weights_col).cast("array<long>").alias("weights"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = settle(rows.groupBy("id").agg(F.min(F.struct("terms", "weights", "asks")).alias("row")).select("id", "row.*"))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, parts = max(1, math.ceil(counts["all"] / ROWS_PER_BLOCK)), max(1, math.ceil(counts["asking"] / QUERIES_PER_BLOCK))

    def packed(some: DataFrame, name: str, count: int) -> DataFrame:
        """One row for each block, its vectors in the order of their ids."""
        return some.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)).agg(F.sort_array(F.collect_list(F.struct("id", "terms", "weights"))).alias("rows"))

    # Each block of queries meets each block of rows; what is copied are whole blocks.
    held = packed(rows, "block", blocks).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = packed(rows.where("asks"), "part", parts).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(queries: pa.Table, held: pa.Table) -> pa.Table:
        if not (queries.num_rows and held.num_rows):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "id", "score")})
        return search(queries, held, k)

    found = asked.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInArrow(compare, "query_id long, id long, score long")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    id_type = vectors.schema[id_col].dataType
    return found.withColumn("rank", order).where(F.col("rank") <= k).select(
        F.col("query_id").cast(id_type).alias("query_id"), "rank", F.col("id").cast(id_type).alias("id"), "score")
