"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_pulse.llm.shared import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _smallest(pairs: DataFrame) -> DataFrame:
    """Each node with the smallest node it is paired with, itself included."""
    return pairs.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``): the component is named by
    its smallest node. No links give no rows.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. The number of links never grows, long
    chains shrink by half and more a round, and each round is written, so that a lost executor
    doesn't restart the search.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _fingerprint(links)
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest(both)
        wide = both.join(low, both.a == low.node).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = _smallest(wide)
        near = wide.join(low, wide.a == low.node)
        links = materialize(
            near.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(near.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        new = _fingerprint(links)
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = new
