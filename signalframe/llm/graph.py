"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.session import materialize


def hung(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Move links to the smallest neighbour of each node.

    ``keep_larger`` moves a node's larger neighbours, otherwise its smaller
    ones and itself.  The minimum is combined before the shuffle, and the join
    back can be split, so a node with very many links needs no single task.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if keep_larger else both.where("b < a")
    least = side.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    if keep_larger:
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = side.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node but the roots; root is the smallest node of its component.

    ``links`` has columns a and b, in any order and with repeats.  Each pass
    hangs larger, then smaller neighbours on a node's smallest one and writes
    the links to the shared checkpoint folder; a path shrinks to a star in a
    number of passes that grows with the logarithm of its length.
    """
    now = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        now = materialize(hung(hung(now, True), False), "links")
