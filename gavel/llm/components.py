"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  Each
    component ends as a star around its smallest node, after a number of
    rounds that grows with the logarithm of the graph's size.
    """
    links = _oriented(edges.select("a", "b"))
    before = None
    while (now := _state(links)) != before:
        before = now
        if now[0]:
            links = _to_smallest(_to_smallest(links, larger=True), larger=False)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node a to the smaller node b, without loops."""
    pair = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return stored(pair.where("a != b").distinct(), "graph-edges")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.join(stored(least, "graph-least"), "a")
    if larger:
        return _oriented(moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
    return _oriented(moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")))
