"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash sum: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node reaches, for every node of ``edges``.

    ``edges`` has two columns of one ordered type; loops, repeated edges and nulls
    are ignored. Each round links the larger neighbours of every node to the
    smallest one it knows (large star), then the smaller neighbours likewise (small
    star), until nothing changes. The rounds grow with the logarithm of the longest
    path, so a chain of any length ends. Grouping only takes minima, combined before
    the shuffle; every round is cut off by a reliable checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    links = (
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct().checkpoint()
    )
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        either_way = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        smallest = either_way.groupBy(F.col("node").alias("parent")).agg(F.min("parent").alias("smallest"))
        links = (
            links.join(smallest, "parent")
            .select("node", F.least("parent", "smallest").alias("parent"))
            .where("node != parent")
            .distinct()
            .checkpoint()
        )
        smallest = links.groupBy("node").agg(F.min("parent").alias("smallest"))
        links = (
            links.join(smallest, "node")
            .select(F.explode(F.array(F.struct("node", F.col("smallest").alias("parent")),
                                      F.struct(F.col("parent").alias("node"), F.col("smallest").alias("parent")))))
            .select("col.*")
            .where("node != parent")
            .distinct()
            .checkpoint()
        )
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(roots)
