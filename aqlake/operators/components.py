"""Sets of things that are joined by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.session import checkpoint_root


def connected_sets(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a, b``); the root is the set's smallest node.

    Each round hangs a node's larger neighbours, and then its smaller ones, on the smallest
    node that it knows. Only minima are gathered for a node, so one with very many links costs
    no more than others. The links are stars around the roots when a round changes nothing.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
