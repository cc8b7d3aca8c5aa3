"""The manifest against a plain loop over its groups, and against rows that were changed."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerframe.llm.manifest import fold, leaf_hash, merkle_manifest

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """(root, proofs) of nodes in order."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [(nodes[i:i + 2], under[i:i + 2]) for i in range(0, len(nodes), 2)]
        for hashes, members in pairs:
            for k, some in enumerate(members):
                for i in some:
                    proofs[i].append(("".join(hashes[:k]), "".join(hashes[k + 1:])))
        nodes, under = [digest(*h) for h, _ in pairs], [sum(m, []) for _, m in pairs]
    return nodes[0], proofs


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {g: plain_tree([plain_leaf(r) for r in some]) for g, some in groups.items()}
    root, tops = plain_tree([t[0] for t in trees.values()])
    return sorted(
        (str(r[0]), plain_leaf(r), trees[g][0], root, trees[g][1][i] + tops[k])
        for k, (g, some) in enumerate(groups.items()) for i, r in enumerate(some)
    )


@pytest.mark.parametrize("levels", [2, 6])
def test_equals_a_plain_loop(spark, levels):
    """Made-up rows: groups of 1, 2, 5 and 37, one of them without a name, repeated and missing ids, NULL and long texts."""
    rows = [(1, "ñ", "one"), (2, "b", None), (3, "b", ""), (None, "b", "x"), (2, "b", None), (3, "b", "other"), (4, None, "y" * 5000), (5, None, "é")]
    rows += [(100 - i, "a", f"text {i}") for i in range(37)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    found = merkle_manifest(docs, fields=FIELDS, levels=levels).collect()
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found)
    assert got == plain_manifest(rows)


def test_changed_rows_do_not_fit(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'a', 'b') AS lang", "concat('text ', id) AS text", "1 AS proof")
    seen = leaf_hash("doc_id", "lang", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text")))
    found = merkle_manifest(docs, fields=FIELDS, carried={"seen": seen})
    fits = {r.doc_id: r.fits for r in found.select("doc_id", (fold(F.col("seen"), F.col("proof")) == F.col("root")).alias("fits")).collect()}
    assert fits == {i: i != 7 for i in range(40)}
    assert merkle_manifest(docs.limit(0), fields=FIELDS).count() == 0
