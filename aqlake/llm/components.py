"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.frames import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node in ``links`` (columns ``a, b``) its component: ``node, root``.

    The root is one of the component's nodes. Each round puts the nodes in a new random
    order, maps each to the first of itself and its neighbours, and rewrites the links
    between the nodes mapped to, until none is left. Random orders keep the number of
    rounds small for long chains as well. The rounds' maps then follow one another. A node with very many links costs no
    more than others: minima are combined before they are shuffled, and joins on such
    a node are split. Links from a node to itself are ignored.
    """
    links = settle(links.where("a <> b").distinct())
    maps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        place = lambda node: F.xxhash64(node, F.lit(len(maps)))
        nearest = both.groupBy("a").agg(F.min_by("b", place("b")).alias("low"))
        low = settle(nearest.select(F.col("a").alias("node"), F.when(place("low") < place("a"), F.col("low")).otherwise(F.col("a")).alias("root")))
        maps.append(low)
        moved = links.join(low.select(F.col("node").alias("a"), F.col("root").alias("a2")), "a") \
            .select("b", F.col("a2").alias("a"))
        moved = moved.join(low.select(F.col("node").alias("b"), F.col("root").alias("b2")), "b") \
            .select("a", F.col("b2").alias("b"))
        links = settle(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = maps[-1]
    for earlier in reversed(maps[:-1]):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        roots = settle(earlier.join(later, "root", "left").select("node", F.coalesce("further", "root").alias("root")))
    return roots
