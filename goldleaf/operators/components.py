"""Connected components of a graph of links, by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.sources.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest
    node of its component.

    Each turn hangs a node's larger neighbours, then its smaller ones, on the
    smallest node among them, until every node hangs on its root. A node that
    many others hang on is spread by the joins, never gathered in one row. The
    number of turns grows with the logarithm of a component's length.
    """
    pairs = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                         .filter("node != root").distinct())
    before = None
    while before != (now := _state(pairs)):
        before = now
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.filter("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        pairs = checkpointed(larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                             .unionByName(least.select("node", F.col("least").alias("root")))
                             .filter("node != root").distinct())
    roots = pairs.select(F.col("root").alias("node"), "root").distinct()
    return pairs.unionByName(roots)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
