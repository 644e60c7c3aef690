"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex id that each linked vertex can reach.

    ``links`` holds two columns, ``a`` and ``b``, of one orderable type; links
    have no direction, and null ends and self-links count as no link. Returns
    (vertex, component) for every vertex with a link.

    Alternating large-star and small-star steps (Kiveris et al., 2014): the
    large star hangs every larger neighbour of a vertex on its smallest
    neighbour, the small star does so with the smaller ones. The links turn
    into stars around each component's smallest vertex in a number of steps
    that grows with the logarithm of the graph, however long its chains are.
    The loop ends when a step changes no link, never at a fixed count. Each
    step's links go to the shared checkpoint folder.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = materialize(links.where(F.col("a") != F.col("b")).select(a, b).distinct())
    mark = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
        large = both.where(F.col("b") > F.col("a")).join(hubs, "a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        large = materialize(large.distinct())
        hubs = large.groupBy("a").agg(F.min("b").alias("hub"))
        small = (large.join(hubs, "a").where(F.col("b") != F.col("hub"))
                 .select(F.col("b").alias("a"), F.col("hub").alias("b"))
                 .unionByName(hubs.select("a", F.col("hub").alias("b"))))
        stars = materialize(small.distinct())
        before, mark = mark, _fingerprint(stars)
        if mark == before:
            break
    roots = stars.select(F.col("b").alias("vertex")).distinct()
    return (stars.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .unionByName(roots.select("vertex", F.col("vertex").alias("component"))))


def _fingerprint(links: DataFrame) -> tuple:
    """A value that changes when the set of links does."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())
