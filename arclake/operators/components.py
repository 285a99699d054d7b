"""Connected components of a link table by star contraction.

Each round hangs every node on the smallest node known near it, first from
the side of the smaller end of a link, then from the side of the larger one.
Paths shorten by a constant factor, so the number of rounds grows with the
logarithm of the longest chain.  A round is two grouped minimums and two
equi-joins; no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arclake.session import checkpoint_root


def star_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``: the smallest node
    reachable from it.  Links count both ways; links to null or from a node
    to itself connect nothing (a node with only such links is left out)."""
    checkpoint_root(links.sparkSession)
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint(eager=True)
    )
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).distinct().checkpoint(eager=True)
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, equal when the links are equal."""
    digest = F.xxhash64("hi", "lo")
    row = edges.agg(
        F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.shiftright(digest, 24))
    ).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    nearest = both.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("near"))
    return edges.join(nearest, "lo").select("hi", F.least("lo", "near").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest."""
    nearest = edges.groupBy("hi").agg(F.min("lo").alias("near"))
    moved = edges.join(nearest, "hi").where(F.col("lo") != F.col("near"))
    return moved.select(F.col("lo").alias("hi"), F.col("near").alias("lo")).unionByName(
        nearest.select("hi", F.col("near").alias("lo"))
    )
