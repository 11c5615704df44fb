"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfill.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``) to the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Paths halve each
    time, so long chains take few passes. Each pass is written to the shared
    folder, which cuts the lineage. The links always form few edges per
    node, and no node's neighbours are gathered in one row. Returns ``node,
    root``, without the roots themselves; links of a node to itself are ignored.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before, now = None, _checksum(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _relink(both, F.col("b") > F.col("a"))
        edges = _relink(larger, F.lit(True))
        before, now = now, _checksum(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _relink(edges: DataFrame, moved: Column) -> DataFrame:
    """Link each node's ``moved`` neighbours, and the node itself, to the least of the node and its neighbours.

    The least neighbours are written before the join: with two stored sides Spark splits
    the links of a node that has very many.
    """
    least = materialize(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
    handed = edges.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return materialize(handed.unionByName(own).where("a != b").distinct(), "links")


def _checksum(edges: DataFrame) -> tuple:
    """Number of links and a sum over their hashes: equal only for equal sets, but for one chance in 2^64."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
