"""A Merkle manifest of a dataset: one root hash, and for each row a proof that the root holds it.

Each row is a leaf.  Pairs of nodes that follow one another are hashed together until one is left per group;
the groups' roots are hashed in the same way to the root of the dataset.  To check a row later, its
own hash and the hashes beside its way up are enough.

Rows are numbered within their group, and blocks of ``2**LEVELS`` neighbours are brought together once.  The binary
digits of a row's number are columns; grouping them away one after the other, from the last on, makes the block's
tree out of nested structs, without another shuffle.  One expression then walks down each tree and hands its rows their
proofs.  The blocks' own roots, far fewer, are rows of the next tree, so no task ever holds more than a block.
Only there a join is needed: a block's proof goes on with that of its root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.common import stored
from ledgerframe.operators.numbering import number_rows

# Levels of a block's tree: 256 rows.
LEVELS = 8

ROW_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
STEP = "struct<before: string, after: string>"


def leaf_hash(*columns: str | Column) -> Column:
    """Digest of a row: each value as text behind its length in bytes, NULL as ``-``."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's hash and the hashes beside its way up."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all the hashes in a proof, from the row up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _proofs(node: Column, level: int) -> Column:
    """(item, proof) of every row under ``node``, whose tree has ``level`` levels."""
    if level == 0:
        return F.array(F.struct(node["item"].alias("item"), F.array().cast(f"array<{STEP}>").alias("proof")))
    children = node["children"]

    def under(child: Column, place: Column) -> Column:
        beside = F.struct(
            F.when(place == 1, children[0]["node"]["hash"]).otherwise("").alias("before"),
            F.when((place == 0) & (F.size(children) > 1), F.get(children, F.lit(1))["node"]["hash"]).otherwise("").alias("after"),
        )
        step = F.when(node["hashed"], F.array(beside)).otherwise(F.array().cast(f"array<{STEP}>"))
        return F.transform(_proofs(child["node"], level - 1), lambda x: F.struct(x["item"].alias("item"), F.concat(x["proof"], step).alias("proof")))

    return F.flatten(F.transform(children, under))


def trees(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(group, item, proof, root): one tree per group over rows of (group, place, total, hash, item).

    ``place`` counts a group's rows from 0 and ``total`` is their number.
    """
    block = F.shiftright("place", levels)
    digits = [f"digit_{i}" for i in range(levels)]
    nodes = rows.select(
        "group", block.alias("block"), "total", *[F.shiftright("place", i).bitwiseAND(F.lit(1)).alias(d) for i, d in enumerate(digits)],
        F.struct("hash", F.lit(False).alias("hashed"), F.lit(None).cast("int").alias("children"), "item").alias("node"),
    ).repartition("group", "block")
    for level, digit in enumerate(digits):
        # A group whose tree is complete keeps its root as it is.
        hashed = F.col("total") > (1 << level)
        children = F.sort_array(F.collect_list(F.struct(digit, "node")))
        nodes = nodes.groupBy("group", "block", "total", *digits[level + 1:]).agg(children.alias("children"))
        hashes = F.array_join(F.transform("children", lambda c: c["node"]["hash"]), "")
        nodes = nodes.select(
            "group", "block", "total", *digits[level + 1:],
            F.struct(
                F.when(hashed, F.sha2(hashes, 256)).otherwise(hashes).alias("hash"), hashed.alias("hashed"), "children"
            ).alias("node"),
        )
    blocks = stored(nodes, "tree-blocks")
    leaves = blocks.select("group", "block", F.col("node.hash").alias("hash"), F.explode(_proofs(F.col("node"), levels)).alias("leaf"))
    found = leaves.select("group", "block", "hash", "leaf.item", "leaf.proof")
    if blocks.where(F.col("block") > 0).isEmpty():
        return found.select("group", "item", "proof", F.col("hash").alias("root"))
    above = trees(
        blocks.select(
            "group", F.col("block").alias("place"), F.shiftright(F.col("total") - 1, levels).alias("_last"), F.col("node.hash").alias("hash"),
            F.col("block").alias("item"),
        ).withColumn("total", F.col("_last") + 1).drop("_last"), levels,
    ).select("group", F.col("item").alias("block"), F.col("proof").alias("rest"), "root")
    return found.join(above, ["group", "block"]).select("group", "item", F.concat("proof", "rest").alias("proof"), "root")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` of (group, ...) with each one's ``place`` in its group, from 0, and the group's ``total``."""
    placed = number_rows(rows, [F.col(c).asc_nulls_first() for c in ["group", *order]], "position")
    groups = placed.groupBy(F.col("group").alias("_of")).agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("total"))
    return placed.join(groups, F.col("group").eqNullSafe(F.col("_of"))).withColumn("place", F.col("position") - F.col("_first")).drop(
        "_of", "_first", "position"
    )


def merkle_manifest(docs: DataFrame, group: str = "lang", key: str = "doc_id", fields: list[str] | None = None, carried: dict[str, Column] | None = None,
                    levels: int = LEVELS) -> DataFrame:
    """(key, leaf, subroot, root, proof, and what ``carried`` names) of every row.

    Groups are in ascending order with NULL first, their rows by ``key``, again with NULL first, then by hash, so that repeated rows take
    neighbouring places.  ``proof`` lists the hashes to put before and after a row's own on each level up to ``root``.
    ``carried`` adds columns made from ``docs``; an empty table gives no rows.
    """
    carried = carried or {}
    leaves = stored(docs.select(
        F.col(group).alias("group"), F.col(key).alias("key"), leaf_hash(*(fields or ROW_FIELDS)).alias("hash"),
        F.struct(F.lit(0).alias("none"), *[c.alias(n) for n, c in carried.items()]).alias("carried"),
    ), "leaves")
    # The group stands for NULL and any text at once.
    placed = _numbered(leaves, ["key", "hash"]).withColumn("group", F.struct("group"))
    rows = trees(placed.select("group", "place", "total", "hash", F.struct("key", "hash", "carried").alias("item")), levels)
    rows = stored(rows, "group-proofs")
    subroots = rows.groupBy("group").agg(F.min("root").alias("hash")).select(F.lit(0).alias("set"), F.col("group.group").alias("name"), "hash")
    top = _numbered(subroots.withColumnRenamed("set", "group"), ["name"])
    tops = trees(top.select("group", "place", "total", "hash", F.struct("name").alias("item")), levels).select(
        F.col("item.name").alias("_name"), F.col("proof").alias("rest"), F.col("root").alias("whole")
    )
    joined = rows.join(tops, F.col("group.group").eqNullSafe(F.col("_name")))
    return joined.select(
        F.col("item.key").alias(key), F.col("item.hash").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"),
        F.concat("proof", "rest").alias("proof"), *[F.col(f"item.carried.{n}").alias(n) for n in carried],
    )
