"""Connected components of a table of links, such as records that share a key.

Nodes are tied to the smallest node they know of, again and again, until nothing changes.  Each
pass handles a node's larger neighbours first and its smaller ones then, so that a chain of any length
shrinks by a constant factor a pass.  Links never meet on the driver, and each pass starts from a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import ensure_checkpoint_dir


def links_by_key(rows: DataFrame) -> DataFrame:
    """(node, other): every row of (node, key) linked to the smallest node of its key; a NULL key links nothing.

    A key that n rows share gives n - 1 links, not all pairs.
    """
    keyed = rows.where(F.col("key").isNotNull())
    first = keyed.groupBy("key").agg(F.min("node").alias("other"))
    return keyed.join(first, "key").where(F.col("node") != F.col("other")).select("node", "other")


def _smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's larger, or its smaller, neighbours to the smallest node among it and these neighbours."""
    if larger_only:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        tied = links.select(F.col("other").alias("node"), F.col("node").alias("far")).join(least, "node")
        return tied.select(F.col("far").alias("node"), F.col("least").alias("other"))
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    far = links.join(least, "node").where(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    return far.unionByName(least.select("node", F.col("least").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): each linked node and the smallest node that links reach from it; roots themselves have no row."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links = links.where(F.col("node") != F.col("other")).distinct().checkpoint()
    while True:
        # Once no node has two smaller neighbours and no smaller neighbour has one itself, each points to its root.
        several = links.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        chained = links.join(links.select(F.col("node").alias("other")), "other", "left_semi")
        if several.isEmpty() and chained.isEmpty():
            return links.withColumnRenamed("other", "root")
        links = _smallest(_smallest(links, larger_only=True).distinct(), larger_only=False).distinct().checkpoint()
