"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its
    smallest node. Edges with a null end are no edges; a loop makes its node a component.

    Alternates two steps until nothing changes. The large step links each node's larger
    neighbours to its smallest neighbour; the small step does so with its smaller ones. Both
    keep components whole and turn them into stars around their smallest node in a number of
    rounds that grows with the logarithm of their size. Each round is written to the shared
    folder, and only counts reach the driver.
    """
    nodes = edges.where("a is not null and b is not null")
    loops = nodes.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = stored(nodes.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        links = stored(small.distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.union(centres).union(loops).groupBy("node").agg(F.min("component").alias("component"))


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links that does not depend on their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", "b"))).first())
