"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulo.llm.stages import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach: ``(node, label)``.

    Nodes may be of any type with an order. Direction, repeated edges and loops do not
    matter; edges with a NULL end are ignored; no edges give no rows. Each round points every
    node's larger neighbours, then the node and its smaller neighbours, at the smallest
    node seen, until all links form stars, so long chains shrink by halves. Smallest
    neighbours are written before they are joined back: both sides of the join then have an
    exchange of their own, and Spark can split the rows of a node with very many edges.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a IS NOT NULL AND b IS NOT NULL")
    nodes = stored(edges.distinct(), "edges")
    links = nodes.where("u <> v")
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = stored(_with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
                       .distinct(), "large-star")
        near = _with_smallest(links)
        links = stored(near.select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                   F.col("low").alias("v"))
                       .unionByName(near.select("u", F.col("low").alias("v"))).distinct(), "small-star")
        if _all_stars(links):
            break
    ends = nodes.select(F.col("u").alias("node")).union(nodes.select("v")).distinct()
    return ends.join(links.select(F.col("u").alias("node"), F.col("v").alias("label")), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def _all_stars(links: DataFrame) -> bool:
    """Whether each ``u`` has one ``v``, and no ``v`` is a ``u``."""
    roles = links.select(F.col("u").alias("node")).unionByName(links.select(F.col("v").alias("node")).distinct())
    return roles.groupBy("node").count().where("count > 1").isEmpty()


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add each ``u``'s smallest ``v`` as ``low``."""
    return links.join(stored(links.groupBy("u").agg(F.min("v").alias("low")), "smallest"), "u")
