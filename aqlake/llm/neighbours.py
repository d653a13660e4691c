"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the space again and again by the direction between two sampled vectors.
The trees are fitted on a bounded sample; every vector is then filed in one leaf of each
tree. A query searches all trees through one priority queue: the branch whose boundary
the query lies furthest inside, or least far outside, is followed next, whichever tree it
belongs to. The leaves reached give the candidates, whose exact cosines decide.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqlake.llm.frames import settle

BLOCK_ROWS = 4096


@dataclass
class Forest:
    normals: np.ndarray  # trees x inner nodes x dimensions; node i has children 2i+1 and 2i+2
    cuts: np.ndarray     # trees x inner nodes
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number of each vector in each tree."""
        out = np.empty((len(vectors), len(self.cuts)), np.int64)
        for tree in range(len(self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("nd,nd->n", vectors, self.normals[tree, node]) > self.cuts[tree, node]
                node = 2 * node + 1 + side
            out[:, tree] = node - (2**self.depth - 1)
        return out

    def search(self, vector: np.ndarray, sizes: np.ndarray, rows: float) -> list[tuple[int, int]]:
        """Leaves (tree, leaf) in order of promise, until they hold ``rows`` vectors."""
        inner = 2**self.depth - 1
        margins = self.normals @ vector - self.cuts
        queue = [(-math.inf, tree, 0) for tree in range(len(self.cuts))]
        found, held = [], 0
        while queue and held < rows:
            margin, tree, node = heapq.heappop(queue)
            if node >= inner:
                if sizes[tree, node - inner]:
                    found.append((tree, node - inner))
                    held += sizes[tree, node - inner]
                continue
            lead = float(margins[tree, node])
            heapq.heappush(queue, (max(margin, -lead), tree, 2 * node + 2))
            heapq.heappush(queue, (max(margin, lead), tree, 2 * node + 1))
        return found


def fit_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> Forest:
    """Fit trees on unit vectors. A branch without two different samples cuts at random."""
    rng = np.random.default_rng(seed)
    inner = 2**depth - 1
    normals = rng.normal(size=(trees, inner, sample.shape[1]))
    cuts = np.zeros((trees, inner))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            rows = members.pop(node, np.empty(0, np.int64))
            if len(rows) > 1:
                a, b = sample[rng.choice(rows, 2, replace=False)]
                if (a != b).any():
                    normals[tree, node] = a - b
            normals[tree, node] /= np.linalg.norm(normals[tree, node])
            along = sample[rows] @ normals[tree, node]
            cuts[tree, node] = np.median(along) if len(rows) else 0.0
            members[2 * node + 1], members[2 * node + 2] = rows[along <= cuts[tree, node]], rows[along > cuts[tree, node]]
    return Forest(normals, cuts, depth)


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: finite, without nulls and not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of very large or small values would not fit
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for equal vectors wherever they stand."""
    a, b = _units(queries), _units(vectors)
    out = np.zeros((len(a), len(b)))
    for d in range(a.shape[1]):
        out += a[:, d, None] * b[None, :, d]
    return np.clip(out, -1.0, 1.0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", trees: int = 4,
                       effort: float = 1.2, sample_rows: int = 20_000, leaf_rows: int = 512, seed: int = 0) -> DataFrame:
    """The k nearest rows found for each row that ``is_query`` selects: ``query_id, rank, vec_id, score``.

    Nearness is the cosine; ties go to the smaller id; a row isn't its own neighbour.
    ``effort`` is how many vectors a query's leaves hold, all trees together, as a share
    of all vectors. Clustered vectors need little; for vectors without any structure,
    finding nine of ten neighbours takes about as much as there are rows. Every row is
    filed, while the trees are fitted on about ``sample_rows``. Vectors that are null, zero,
    of another length than most or that hold null or non-finite values take no part. Rows
    that repeat an id are one row. Queries without any candidate give no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")) \
        .where(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "length").first()
    id_type = vectors.schema[id_col].dataType.simpleString()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score double")
    rows = rows.where(F.size("vector") == lengths["length"])
    total = lengths["rows"]
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < sample_rows / total).orderBy("id").select("vector").toPandas()["vector"]
    depth = max(0, int(math.log2(max(1, min(total, sample_rows) / leaf_rows))))
    points = np.stack(sample.to_numpy()) if len(sample) else np.ones((1, lengths["length"]))
    forest = fit_forest(_units(points.astype(float)), trees, depth, seed)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                places = forest.leaves(_units(np.stack(batch["vector"].to_numpy())))
                yield pd.DataFrame({"id": batch["id"].repeat(trees), "tree": np.tile(np.arange(trees), len(batch)), "leaf": places.ravel()})

    filed = settle(rows.select("id", "vector").mapInPandas(file, f"id {id_type}, tree int, leaf int").distinct())
    sizes = np.zeros((trees, 2**depth), np.int64)
    for r in filed.groupBy("tree", "leaf").agg(F.count("*").alias("rows")).collect():  # at most trees * 2^depth rows
        sizes[r["tree"], r["leaf"]] = r["rows"]
    asking = rows.where("asks")
    query_blocks = math.ceil(asking.count() / BLOCK_ROWS)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i:i + 256]
                hits = [(q, tree, leaf, block) for q, v in enumerate(_units(np.stack(part["vector"].to_numpy())))
                        for tree, leaf in forest.search(v, sizes, effort * total) for block in range(-(-int(sizes[tree, leaf]) // BLOCK_ROWS))]
                q, tree, leaf, block = np.array(hits, np.int64).reshape(-1, 4).T
                yield pd.DataFrame({"id": part["id"].to_numpy()[q], "vector": part["vector"].to_numpy()[q], "tree": tree, "leaf": leaf, "block": block})

    # A leaf may hold any number of rows and be searched by any number of queries: both are dealt into blocks.
    asked = asking.select("id", "vector").distinct().mapInPandas(search, f"id {id_type}, vector array<double>, tree int, leaf int, block int") \
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(query_blocks, 1))).cast("int"))
    blocks = {(t, n): -(-int(sizes[t, n]) // BLOCK_ROWS) for t in range(trees) for n in range(2**depth) if sizes[t, n] > BLOCK_ROWS}
    count = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for (t, n), c in blocks.items() for x in (t * 2**depth + n, c))),
                                    F.col("tree") * 2**depth + F.col("leaf")), F.lit(1)) if blocks else F.lit(1)
    stored = filed.join(rows.select("id", "vector").dropDuplicates(["id"]), "id") \
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), count).cast("int")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(query_blocks, 1) - 1))))

    def rerank(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(held):
            held = held.sort_values("id")
            ids, points = held["id"].to_numpy(), np.stack(held["vector"].to_numpy())
            for i in range(0, len(queries), 256):
                part = queries.iloc[i:i + 256]
                for query, scores in zip(part["id"], _cosines(np.stack(part["vector"].to_numpy()), points)):
                    scores[ids == query] = -np.inf
                    best = np.argsort(-scores, kind="stable")[:k]
                    found += [(query, ids[j], scores[j]) for j in best if scores[j] > -np.inf]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["tree", "leaf", "block", "part"]
    pairs = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(rerank, f"query_id {id_type}, vec_id {id_type}, score double")
    near = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
