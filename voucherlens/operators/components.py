"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star contraction. Each round first links every node's larger
neighbours to the smallest node it knows, then links its smaller ones to it, until
every component is a star around its smallest node. The number of edges never
grows and the rounds grow with the logarithm of a component's length, so long
chains need few. A node's smallest neighbour is a map-side combined ``min``; it
is stored first, so that the join back to the edges shuffles both sides and
adaptive execution can split a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlens.session import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """(u, v, m) for each edge (u, v): m is the smallest of u and its partners."""
    smallest = (edges.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("_v"))
                .select("_u", F.least("_u", "_v").alias("m")))
    return edges.join(stored(smallest, "smallest-partner"), F.col("u") == F.col("_u")).select("u", "v", "m")


def connected_components(spark: SparkSession, edges: DataFrame, src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node id reachable from node.

    Nodes are those on an edge between two different, non-NULL ids."""
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    stars = stored(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "component-edges")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = stored(_with_smallest(both).where(F.col("v") > F.col("u"))
                    .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
                    "component-edges")
        down = _with_smallest(up)
        stars = stored(down.select("u", F.col("m").alias("v"))
                       .unionByName(down.select(F.col("v").alias("u"), F.col("m").alias("v")))
                       .where(F.col("u") != F.col("v")).distinct(), "component-edges")
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    centres = stars.select("v").distinct()
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(centres.select(F.col("v").alias("node"), F.col("v").alias("component"))))
