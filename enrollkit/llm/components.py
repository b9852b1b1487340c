"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.staging import staged


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to the least one of its neighbourhood."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_least_neighbour(both), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect the smaller neighbours of every node, and the node, to the least of them."""
    joined = links.join(_least_neighbour(links), "a")
    return (
        joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        .where("a > b")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is its least node.

    Alternating star contractions: each round is a few aggregations and joins over
    the links, and the number of rounds grows with the logarithm of the longest
    chain. A node with very many links is reduced inside each task before the
    shuffle. Links of a node with itself, or with null, say nothing and are left out.
    """
    links = staged(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = staged(_small_star(_large_star(links)), "links")
