"""Connected components of a link table, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.llm.staging import staged


def followed(parents: DataFrame) -> DataFrame:
    """Follow the parents of (node, parent) until every node names the root of its tree."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = staged(parents.join(up, "parent", "left")
                         .select("node", F.coalesce("above", "parent").alias("parent"),
                                 (F.coalesce("above", "parent") != F.col("parent")).alias("moved")), "parents")
        if parents.where("moved").isEmpty():
            return parents.select("node", "parent")
        parents = parents.select("node", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Each round points every node at its smallest neighbour, contracts the trees that makes,
    and keeps the links between trees. At least half of the linked nodes vanish per round.
    """
    links = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    found = None
    while True:
        both = links.union(links.select("b", "a"))
        parents = followed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                          .select("node", F.least("node", "low").alias("parent")))
        if found is None:
            found = parents
        else:
            up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            found = staged(found.join(up, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent")),
                           "components")
        root_a = parents.select(F.col("node").alias("a"), F.col("parent").alias("ra"))
        root_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("rb"))
        links = staged(links.join(root_a, "a").join(root_b, "b").where("ra <> rb")
                       .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
        if links.isEmpty():
            return found.select("node", F.col("parent").alias("component"))
