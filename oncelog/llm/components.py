"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncelog.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node that has a link; a component is named by its smallest node.

    ``links`` has two columns of one orderable type; direction, repeats,
    links of a node to itself and links with a null don't matter.

    Alternates the large-star and small-star operations until the links no
    longer change.  Each links a node's neighbours to the smallest of them, so
    no node's neighbours are ever gathered in one place, and the number of
    rounds grows with the logarithm of the number of nodes.
    """
    one, two = links.columns
    links = links.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("component"))
    links = store(links.where("node > component").distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        links = store(_small_star(_large_star(links)), "links")
    return links.union(links.select("component", "component").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("component", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("component"))
    larger = both.where("near > node").join(least, "node")
    return larger.select(F.col("near").alias("node"), "component").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("component").alias("least"))
    smaller = links.join(least, "node").where("component > least").select("component", "least")
    return smaller.union(least).toDF("node", "component").distinct()
