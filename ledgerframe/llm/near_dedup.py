"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in at most three bits agree in at least two
of five blocks of bits.  So each pair of blocks, with its value, names a shard,
and every link lies whole in one of the ten shards of its fingerprints.  A shard
builds a BK-tree, in which a node's children are keyed by their distance to it,
and each fingerprint follows only the edges within the radius.  A shard tells
which fingerprints are connected, not every pair of them, so a large group of near
copies gives as many links as it has members.

Equal fingerprints are one before any of this.  Shards are tasks' own and never
broadcast, since their total grows with the corpus.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import read_table, stored

SHINGLE = 3
SEED = 42
RADIUS = 3
BITS = 64

_SPLIT = re.compile(rb"[\x20\x09-\x0D]+")
_LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, unsigned; 0 for a text without words."""
    words = [w for w in _SPLIT.split((text or b"").translate(_LOWER)) if w]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        set_bits += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed long."""

    def make(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        make, "doc_id long, fingerprint long"
    )


class BkTree:
    """Fingerprints whose children are keyed by their integer Hamming distance to the parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def near(self, value: int, radius: int):
        """The members within ``radius``; only edges that can lead there are followed."""
        nodes = [self.root]
        while nodes:
            own, children = nodes.pop()
            distance = (value ^ own).bit_count()
            if distance <= radius:
                yield own
            if children:
                nodes += [children[d] for d in range(max(1, distance - radius), distance + radius + 1) if d in children]


def connected(values: list[int], radius: int) -> list[tuple[int, int]]:
    """(member, smallest member of its group) for the linked ones among distinct ``values``."""
    parent = {v: v for v in values}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    tree = BkTree(values[0])
    for value in values[1:]:
        for other in tree.near(value, radius):
            a, b = root(value), root(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
        tree.add(value)
    return [(v, r) for v in values if (r := root(v)) != v]


def block_masks(radius: int) -> list[int]:
    """Bit masks of every pair of ``radius + 2`` blocks; at most ``radius`` changed bits leave two blocks alone."""
    edges = np.linspace(0, BITS, radius + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): enough pairs of linked fingerprints to connect every group; ``values`` holds distinct ones."""
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in block_masks(radius)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    sharded = values.select("fingerprint", F.explode(keys).alias("shard"))

    def search(batches):
        held, rest = [], None
        for batch in batches:
            held.append(batch)
        if not held:
            return
        table = pa.Table.from_batches(held)
        shard, value = table["shard"].to_numpy(), table["fingerprint"].to_numpy()
        order = np.argsort(shard, kind="stable")
        shard, value = shard[order], value[order]
        begin = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1)) if len(shard) else np.array([], int)
        end = np.append(begin[1:], len(shard))
        found = []
        for a, b in zip(begin[end - begin > 1].tolist(), end[end - begin > 1].tolist(), strict=True):
            found += connected(np.unique(value[a:b]).view(np.uint64).tolist(), radius)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return sharded.repartition("shard").mapInArrow(search, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): every linked node and the smallest node that it reaches.

    Alternates two steps until nothing changes: larger neighbours, then smaller ones, are tied to the
    smallest node that a node knows.  Chains shrink by a constant factor each time.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where(F.col("a") != F.col("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(small, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))
        )
        edges = stored(tied.where(F.col("a") != F.col("b")).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Words are lower-cased for A-Z and split at white space; a text with fewer words than a shingle counts as one shingle.
    Texts without words, NULL among them, have fingerprint 0 and are linked like others.
    ``component_id`` is the smallest doc_id that links of at most ``radius`` differing bits reach, the row's own included.
    Rows that repeat a doc_id count as one document; a NULL doc_id names no component unless all members have none.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    values = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(links(values.select("fingerprint"), radius))
    rooted = values.join(groups, values.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
