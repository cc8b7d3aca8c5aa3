"""Divide documents into shards of nearly equal bytes, equal texts together.

Texts are ordered by a 64-bit hash, and a run of hashes forms a shard.  Equal
texts have equal hashes, so a group of copies is one atomic item.  The
smallest shard capacity for which greedy cutting needs no more than the wanted
number of shards is found by binary search.  Within that capacity the shards are
then cut as evenly as whole groups allow, so one large group doesn't make the
others fill up to its size.  The cuts are 23 hash values, and every document finds
its shard by comparing with them.

The greedy check needs group sizes only near the cuts.  It works on the byte
totals of hash ranges, and ranges that leave it undecided are summed again in
finer ranges.  So the rows that reach the driver are bounded whatever the
number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.common import read_table, stored

SHARDS = 24
ROW_BYTES = 8
# Hash bits that the first ranges share, and those that each finer look adds.
FIRST_BITS = 14
MORE_BITS = 8
# Groups that may be fetched one by one.
MAX_GROUPS = 50_000
# A range of several groups is split while it holds more than this share of a mean shard.
FINE_SHARE = 0.05
# Parts in which the rows of a shard are numbered.
NUMBERING_PARTS = 512

_SPAN = 1 << 64


class Ranges:
    """Byte totals of the hash ranges in order, some of them split finer than others."""

    def __init__(self, ranges: list[tuple[int, int, int, int]]):
        # (first hash, number of hashes, bytes, groups)
        self.set(ranges)

    def set(self, ranges):
        self.ranges = sorted(ranges)
        self.ends, total = [], 0
        for r in self.ranges:
            total += r[2]
            self.ends.append(total)
        self.total = total

    def furthest(self, limit: int) -> tuple[int, int, int | None]:
        """Bounds of the last group end at or under ``limit`` bytes, and the range that leaves it open."""
        at = bisect_right(self.ends, limit)
        start = self.ends[at - 1] if at else 0
        if at == len(self.ranges) or self.ranges[at][3] == 1 or limit == start:
            return start, start, None
        return start, limit, at

    def cut(self, capacity: int, shards: int) -> tuple[list[int], int, set[int]]:
        """Cuts the greedy check surely reaches, the furthest it may reach, and the ranges left open."""
        low = high = 0
        cuts, unsure = [], set()
        for _ in range(shards):
            low, _, a = self.furthest(low + capacity)
            _, high, b = self.furthest(high + capacity)
            unsure |= {a, b} - {None}
            cuts.append(low)
        return cuts, high, unsure


def smallest_capacity(ranges: Ranges, shards: int, finer) -> tuple[int, list[int]]:
    """The smallest capacity that holds all groups in ``shards`` runs, and the byte position of each cut.

    ``finer(ranges)`` returns the given ranges, all of one width, split further, down to single groups.
    """
    low, high = -(-ranges.total // shards), ranges.total
    while True:
        middle = (low + high) // 2
        cuts, reach, unsure = ranges.cut(middle, shards)
        if unsure and (low >= high or cuts[-1] < ranges.total <= reach):
            widest = max(ranges.ranges[i][1] for i in unsure)
            split = {i for i in unsure if ranges.ranges[i][1] == widest}
            ranges.set([r for i, r in enumerate(ranges.ranges) if i not in split] + finer([ranges.ranges[i] for i in split]))
        elif low >= high:
            return low, cuts
        elif cuts[-1] >= ranges.total:
            high = middle
        else:
            low = middle + 1


def even_cuts(ranges: Ranges, capacity: int, shards: int) -> list[int]:
    """The byte position at which each run ends: near equal runs of whole ranges, none over ``capacity``.

    The capacity must be one for which ``shards`` runs are enough.
    """
    ends = [0, *ranges.ends]
    # From the n-th of these positions on, n more runs can hold the rest.
    least = [ranges.total]
    for _ in range(shards):
        least.append(ends[bisect_left(ends, least[-1] - capacity)])
    cuts, at = [], 0
    for left in range(shards, 0, -1):
        start = ends[at]
        if start == ranges.total:
            break
        # Ranges above the fair share get a run of their own; the others share what is left.
        sizes = [r[2] for r in ranges.ranges[at:]]
        large, fair = [], (ranges.total - start) / left
        while len(large) < len(more := [s for s in sizes if s > fair]):
            large, fair = more, (ranges.total - start - sum(more)) / (left - len(more))
        wall = next((i for i, s in enumerate(sizes, at) if s > fair), len(ends) - 1)
        runs = max(1, round((ends[wall] - start) / fair)) if fair else 1
        target = start + (ends[wall] - start) / runs if wall > at else ends[at + 1]
        low = max(at + 1, bisect_left(ends, least[left - 1]))
        high = bisect_right(ends, start + capacity) - 1
        near = bisect_left(ends, target)
        at = min((min(max(i, low), high) for i in (near - 1, near)), key=lambda i: abs(ends[i] - target))
        cuts.append(ends[at])
    return cuts


def _finer(groups: DataFrame, ranges: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    inside = F.lit(False)
    key = F.col("text_hash")
    for first, span, _, _ in ranges:
        inside = inside | key.between(first, first + span - 1)
    wanted = groups.where(inside)
    few = sum(r[3] for r in ranges) <= MAX_GROUPS
    return _totals(wanted, 64 if few else min(64, 65 - ranges[0][1].bit_length() + MORE_BITS))


def _totals(groups: DataFrame, bits: int) -> list[tuple[int, int, int, int]]:
    """Bytes and groups of each hash range that shares its first ``bits`` bits."""
    span = _SPAN >> bits
    part = F.shiftright("text_hash", 64 - bits) if bits < 64 else F.col("text_hash")
    rows = groups.groupBy(part.alias("part")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("groups"))
    return [(r["part"] * span, span, int(r["bytes"]), r["groups"]) for r in rows.collect()]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every row.

    The largest shard has the fewest bytes that runs of whole groups allow, and the others are near equal.  A size is the text's UTF-8
    bytes plus 8.  A NULL text counts as empty and joins the group of empty texts; rows that repeat
    are separate rows of one group.  Slots number the rows of a shard from 0 without
    gaps.  An empty table gives no rows, and with fewer groups than shards some shards stay empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "shard-rows",
    )
    groups = stored(rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")), "shard-groups")
    cuts = shard_cuts(groups, shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("text_hash") >= F.lit(cut)).cast("int")
    placed = rows.withColumn("shard", shard).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(NUMBERING_PARTS)).cast("int")
    )
    # Rows are numbered within small parts of a shard; a part begins where the earlier ones end.
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("begin"))
    own = Window.partitionBy("shard", "part").orderBy("doc_id", "text_hash")
    return (
        placed.withColumn("place", F.row_number().over(own))
        .join(begins, ["shard", "part"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("begin") + F.col("place") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def shard_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The hash with which each shard after the first begins; shards that stay empty have no cut."""
    ranges = Ranges(_totals(groups, FIRST_BITS))
    if not ranges.total:
        return []
    capacity, _ = smallest_capacity(ranges, shards, lambda wanted: _finer(groups, wanted))
    while coarse := [r for r in ranges.ranges if r[3] > 1 and r[2] > FINE_SHARE * ranges.total / shards]:
        widest = max(r[1] for r in coarse)
        split = [r for r in coarse if r[1] == widest]
        ranges.set([r for r in ranges.ranges if r not in split] + _finer(groups, split))
    positions = even_cuts(ranges, capacity, shards)
    begins = {0, *ranges.ends}
    first = dict(zip([0, *ranges.ends[:-1]], [r[0] for r in ranges.ranges], strict=True))
    assert begins.issuperset(positions)
    return sorted({first[p] for p in positions if p < ranges.total})


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, folder, "documents"))
