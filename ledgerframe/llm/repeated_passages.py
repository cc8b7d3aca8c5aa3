"""Remove passages that an earlier document, or an earlier place of the same one, already holds.

Every window of ``WINDOW`` words whose words also start earlier in the corpus goes.  To find these without comparing all
windows, shorter pieces, the anchors, are hashed at the places of a difference cover modulo ``PERIOD`` only: any two
equal windows hold an equal anchor at the same offset.  Windows are looked at in full only where one of their anchors
occurs again.

Documents are dealt into blocks by a hash of their id.  A block sends each distinct hash once to the part of the hash
range it belongs to, and gets back those that other blocks hold too, or hold earlier.  So a passage that a third of all
documents share costs one hash per block.  Blocks and parts have bounded sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import read_table

WINDOW = 20

# Every difference modulo 13 occurs between two of these.
PERIOD = 13
COVER = [0, 1, 3, 9]

# Text in a block, text whose hashes a part receives, and the fewest parts.
BLOCK_BYTES = 2 << 20
PART_BYTES = 64 << 20
PARTS = 256

# Odd multipliers of the two hashes of a window.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
LAST = np.iinfo(np.int64).max

SENT = "part int, block int, hashes binary, checks binary, firsts binary"


class Block:
    """The words of a block's documents behind one another, in ascending order of doc_id."""

    def __init__(self, table: pa.Table):
        ids, texts = table["doc_id"].to_pylist(), table["text"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] or b""))
        self.ids, self.texts = [ids[i] for i in order], [texts[i] or b"" for i in order]
        digest = xxhash.xxh64_intdigest
        words = [np.fromiter(map(digest, some), np.uint64, len(some)) for some in map(bytes.split, self.texts)]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.words = np.concatenate([*words, np.zeros(0, np.uint64)])
        self.ends = np.cumsum(self.sizes)
        self.place = np.arange(len(self.words)) - np.repeat(self.ends - self.sizes, self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.place

    def hashes(self, length: int, factor: int = FACTORS[0]) -> np.ndarray:
        """The hash of ``length`` words from each place on; only those within one document mean anything."""
        found = np.zeros(len(self.words), np.uint64)
        padded = np.append(self.words, np.zeros(length, np.uint64))
        for k in range(length):
            found = found * np.uint64(factor) + padded[k:k + len(found)]
        return found

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, hashes) of the anchors in documents that have a window."""
        length = window - PERIOD + 1
        there = np.isin(self.place % PERIOD, COVER) & (self.left >= length) & (self.place + self.left >= window)
        places = np.flatnonzero(there)
        return places, self.hashes(length)[places]


def _send(block: int, parts: int, hashes: np.ndarray, checks: np.ndarray, firsts: np.ndarray) -> pa.Table:
    """Sorted hashes, cut into the parts of the hash range."""
    bits = np.uint64(64 - parts.bit_length() + 1)
    part = (hashes >> bits).astype(np.int64) if parts > 1 else np.zeros(len(hashes), np.int64)
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)).tolist()
    columns = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)] for x in (hashes, checks, firsts)]
    arrays = [pa.array(part[cuts[:-1]], pa.int32()), pa.array([block] * (len(cuts) - 1), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)]
    return pa.table(arrays, names=["part", "block", "hashes", "checks", "firsts"])


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _meet(earlier: bool):
    """In a part: which hashes go back to their blocks, because others hold them too or, with ``earlier``, hold them earlier."""

    def meet(table: pa.Table) -> pa.Table:
        sizes = [len(x.as_py()) // 8 for x in table["hashes"]]
        hashes, block = _joined(table["hashes"], np.uint64), np.repeat(table["block"].to_numpy(), sizes)
        checks, firsts = (_joined(table["checks"], np.uint32), _joined(table["firsts"], np.int64)) if earlier else (hashes, hashes)
        order = np.lexsort((block, firsts, checks, hashes)) if earlier else np.argsort(hashes, kind="stable")
        same = (hashes[order][1:] == hashes[order][:-1]) & (checks[order][1:] == checks[order][:-1])
        back = np.append(False, same) if earlier else np.append(False, same) | np.append(same, False)
        owner, value = block[order][back], hashes[order][back]
        order = np.argsort(owner, kind="stable")
        owner, value = owner[order], value[order]
        cuts = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(owner)).tolist()
        return pa.table(
            [pa.array(owner[cuts[:-1]], pa.int32()), pa.array([value[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())],
            names=["block", "hashes"],
        )

    return meet


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, least_parts: int = PARTS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row; ``kept`` holds the words that stay, joined by single spaces.

    Words are what white space separates; NULL and blank texts have none.  All words of a window go whose word sequence also starts in a
    smaller doc_id or at an earlier place of the same document; windows are judged on the texts as they came.  Rows that repeat a doc_id
    follow one another in the order of their texts, and rows without one come last.  ``window`` must be at least ``PERIOD``.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    parts = 1 << (max(least_parts, -(-size // PART_BYTES)) - 1).bit_length()
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    block = F.pmod(F.coalesce(F.xxhash64(F.when(doc_id.isNotNull(), doc_id), F.when(doc_id.isNull(), text))), F.lit(blocks))
    dealt = docs.select(block.cast("int").alias("block"), doc_id.alias("doc_id"), text.alias("text")).repartition("block")

    def send_anchors(table: pa.Table) -> pa.Table:
        hashes = np.unique(Block(table).anchors(window)[1])
        none = np.zeros(0, np.uint8)
        return _send(table["block"][0].as_py(), parts, hashes, none, none)

    def send_windows(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _send(0, parts, *[np.zeros(0, np.uint64)] * 3)
        own = Block(table)
        places, anchors = own.anchors(window)
        values, where, number = np.unique(anchors, return_inverse=True, return_counts=True)
        again = (number > 1) | np.isin(values, _joined(repeated["hashes"], np.uint64))
        count = np.zeros(len(own.words) + PERIOD + 1, np.int64)
        count[places[again[where]] + 1] = 1
        count = np.cumsum(count)
        there = np.flatnonzero((own.left >= window) & (count[PERIOD:-1] > count[:-PERIOD - 1]))
        # The first of equal windows in the block speaks for it.
        hashes, first = np.unique(own.hashes(window)[there], return_index=True)
        first = there[first]
        checks = (own.hashes(window, FACTORS[1])[first] >> np.uint64(32)).astype(np.uint32)
        ids = np.array([LAST if i is None else i for i in own.ids], np.int64)
        return _send(table["block"][0].as_py(), parts, hashes, checks, ids[np.searchsorted(own.ends, first, side="right")])

    def keep(table: pa.Table, earlier: pa.Table) -> pa.Table:
        own = Block(table) if table.num_rows else Block(pa.table({"doc_id": [], "text": []}))
        there = np.flatnonzero(own.left >= window)
        values, first, where = np.unique(own.hashes(window)[there], return_index=True, return_inverse=True)
        gone = np.isin(values, _joined(earlier["hashes"], np.uint64))[where]
        gone |= np.arange(len(there)) != first[where]
        change = np.zeros(len(own.words) + window + 1, np.int64)
        change[there[gone]] += 1
        change[there[gone] + window] -= 1
        stays = np.cumsum(change)[:len(own.words)] == 0
        kept = []
        for some, end, n in zip(own.texts, own.ends.tolist(), own.sizes.tolist(), strict=True):
            words, mine = some.split(), stays[end - n:end]
            kept.append(b" ".join(words if mine.all() else [words[i] for i in np.flatnonzero(mine).tolist()]))
        before = np.append(0, np.cumsum(~stays))
        removed = before[own.ends] - before[own.ends - own.sizes]
        return pa.table([pa.array(own.ids, pa.int64()), pa.array(own.sizes), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                        names=["doc_id", "n_words", "n_removed", "kept"])

    back = "block int, hashes binary"
    anchors = dealt.groupBy("block").applyInArrow(send_anchors, SENT)
    repeated = anchors.groupBy("part").applyInArrow(_meet(earlier=False), back)
    windows = dealt.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(send_windows, SENT)
    earlier = windows.groupBy("part").applyInArrow(_meet(earlier=True), back)
    found = dealt.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept binary"
    )
    return found.withColumn("kept", F.col("kept").cast("string"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    found = drop_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
