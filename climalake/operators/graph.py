"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.sources.lake import stage


def _stored(frame: DataFrame, label: str) -> DataFrame:
    return stage(frame, label)[0]


def components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame] = _stored) -> DataFrame:
    """``node`` and ``label`` for every node of the links ``a``, ``b``; a label is one node of the component.

    Each step gives every node the smallest node beside it and draws the links
    between those anew, until none is left.  Nodes should begin with a hash: then
    a step removes a fixed share of the nodes whatever the shape of the graph.
    ``store`` writes each step's rows to shared storage and reads them back.
    """
    steps: list[DataFrame] = []
    links = store(links.select("a", "b"), "links")
    while not links.isEmpty():
        near = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        label = store(near.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
        steps.append(label.withColumnRenamed("a", "node"))
        left, right = (label.select(F.col("a").alias(end), F.col("label").alias(f"to_{end}")) for end in ("a", "b"))
        links = store(
            links.join(left, "a").join(right, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "links",
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        after = later.select(F.col("node").alias("label"), F.col("label").alias("last"))
        return earlier.join(after, "label", "left").select("node", F.coalesce("last", "label").alias("label"))

    return reduce(follow, reversed(steps))
