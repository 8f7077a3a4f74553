"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): root is the smallest node it reaches.

    Each round hangs the larger neighbours of every node, and then the smaller ones, under
    the smallest neighbour, until every component is a star. Both steps are an
    aggregation and a join, so a node with very many links is split like any skewed key.
    """
    links = stored(_downward(links), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(least, "a")
        links = stored(_downward(near.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                 .unionByName(least.select("a", F.col("low").alias("b")))), "links")
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node; links of a node to itself go."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _state(links: DataFrame) -> tuple[int, int]:
    """Count and checksum of the links, equal once a round changes nothing."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").bitwiseAND((1 << 40) - 1))).first()
    return row[0], row[1]
