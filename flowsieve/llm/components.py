"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.session import checkpoint


def _towards_least(links: DataFrame, onto_larger: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them (or the node), either the larger ones or the rest."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if onto_larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if onto_larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has long columns ``a`` and ``b``. Links move towards smaller nodes
    in alternating steps until each component is a star around its smallest
    node; their number never grows. Returns ``node`` and ``component`` for every
    node with a link to another one except the smallest of each component.
    """
    links = checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = checkpoint(_towards_least(_towards_least(links, True).distinct(), False).distinct())
