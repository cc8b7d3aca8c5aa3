"""Exact de-duplication by Grace hashing.

Texts are compared without white space.  Copies that a task meets are merged
before the shuffle, so a group of copies that holds a third of all rows reaches
its bucket as a few rows.  Spark deals the merged rows out by hash.  A task puts
its share into an open-addressing table (a dict keyed by the complete text) and,
if the distinct texts outgrow the memory set for them, partitions table and
remaining rows into spill files by further bits of the hash, again and again
until each part fits.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import read_table, stored

# The characters that don't count when texts are compared.
BLANKS = b" \t\n\v\f\r"
MERGE_BYTES = 32 << 20
TABLE_BYTES = 128 << 20
FAN_OUT_BITS = 4
# What an entry takes besides its text.
ENTRY_BYTES = 400

GROUP = "digest binary, keep_id long, keep_chars long, keep_rows long, group_size long"
# Repeats of one row that are written out together.
REPEATS = 100_000


def _better(a: tuple, b: tuple) -> tuple:
    """The (length, doc_id) that stays: more code points, then the smaller id; a NULL id loses."""
    return min(a, b, key=lambda x: (-x[0], x[1] is None, x[1] or 0))


class _Table(dict):
    """Complete text -> [rows, best, rows that equal the best]; knows how many bytes it holds."""

    held = 0

    def put(self, content: bytes, rows: int, best: tuple, equal: int) -> None:
        entry = self.get(content)
        if entry is None:
            self[content] = [rows, best, equal]
            self.held += len(content) + ENTRY_BYTES
            return
        entry[0] += rows
        if best == entry[1]:
            entry[2] += equal
        elif _better(entry[1], best) == best:
            entry[1:] = best, equal


def resolve(rows, table_bytes: int, level: int = 0):
    """(text, rows, best, equal) for each distinct text in an iterable of the same, within ``table_bytes``."""
    table = _Table()
    rows = iter(rows)
    for row in rows:
        table.put(*row)
        if table.held > table_bytes and len(table) > 1 and level < 14:
            break
    else:
        yield from ((content, *entry) for content, entry in table.items())
        return
    # The spill files have no name and go with their handle.
    parts = [tempfile.TemporaryFile() for _ in range(1 << FAN_OUT_BITS)]
    try:
        def spill(row):
            bits = int.from_bytes(hashlib.blake2b(row[0], digest_size=8).digest(), "little")
            pickle.dump(row, parts[bits >> level * FAN_OUT_BITS & (1 << FAN_OUT_BITS) - 1], pickle.HIGHEST_PROTOCOL)

        while table:
            content, entry = table.popitem()
            spill((content, *entry))
        for row in rows:
            spill(row)
        for part in parts:
            part.seek(0)
            yield from resolve(_reread(part), table_bytes, level + 1)
            part.close()
    finally:
        for part in parts:
            part.close()


def _reread(part):
    while True:
        try:
            yield pickle.load(part)
        except EOFError:
            return


def _merge(batches):
    """One row per distinct text that a task has in memory at once."""
    table = _Table()
    for batch in batches:
        for doc_id, text, chars in zip(*(batch.column(i) for i in range(3)), strict=True):
            table.put((text.as_py() or b"").translate(None, BLANKS), 1, (chars.as_py() or 0, doc_id.as_py()), 1)
            if table.held > MERGE_BYTES:
                yield _merged(table)
                table = _Table()
    if table:
        yield _merged(table)


def _merged(table: _Table) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([hashlib.sha256(c).digest() for c in table], pa.binary()), pa.array(list(table), pa.binary()),
         *(pa.array(c, pa.int64()) for c in zip(*((n, *best, equal) for n, best, equal in table.values()), strict=True))],
        names=["digest", "content", "rows", "chars", "best_id", "equal"],
    )


def _digests(batches):
    for batch in batches:
        found = [hashlib.sha256((t.as_py() or b"").translate(None, BLANKS)).digest() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.binary()), batch.column(2)], names=["doc_id", "digest", "chars"]
        )


def _contents(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long"), text.cast("binary").alias("text"), F.coalesce(F.length(text), F.lit(0)).cast("long").alias("chars")
    )


def duplicate_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: its digest, the id and length of the row that stays, how many rows equal that one, and all rows."""

    def group(batches):
        rows = (
            (content.as_py(), n.as_py(), (chars.as_py(), best.as_py()), equal.as_py())
            for batch in batches
            for content, n, chars, best, equal in zip(*(batch.column(i) for i in range(1, 6)), strict=True)
        )
        out = []
        for content, n, (chars, best_id), equal in resolve(rows, table_bytes):
            out.append((hashlib.sha256(content).digest(), best_id, chars, equal, n))
            if len(out) == 10_000:
                yield _groups(out)
                out = []
        if out:
            yield _groups(out)

    merged = _contents(docs).mapInArrow(_merge, "digest binary, content binary, rows long, chars long, best_id long, equal long")
    return merged.repartition("digest").mapInArrow(group, GROUP)


def _groups(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), *[pa.int64()] * 4), strict=True)],
        names=["digest", "keep_id", "keep_chars", "keep_rows", "group_size"],
    )


def exact_dedup(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row.

    Of equal texts the longest original stays, then the smallest doc_id.  NULL texts equal empty ones.  Exactly one row of each group
    has ``kept`` set, also where the row that stays is repeated.  A NULL doc_id stays only if no copy of that length has an id.
    """
    groups = stored(duplicate_groups(docs, table_bytes), "text-groups")
    rows = _contents(docs).mapInArrow(_digests, "doc_id long, digest binary, chars long")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    columns = lambda kept, doc_id="keep_id": [
        F.col(doc_id).alias("doc_id"), "keep_id", "group_size", F.lit(kept).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    ]
    # Rows that equal the one that stays are told from the groups, as nothing else tells them apart.
    first = F.explode(F.sequence(F.lit(2), F.col("keep_rows"), F.lit(REPEATS))).alias("first")
    repeats = groups.where("keep_rows > 1").select("*", first).repartition("digest", "first").select(
        "*", F.explode(F.sequence("first", F.least("keep_rows", F.col("first") + REPEATS - 1)))
    )
    return (
        rows.join(groups, "digest").where(~stays).select(columns(False, "doc_id"))
        .unionByName(groups.select(columns(True)))
        .unionByName(repeats.select(columns(False)))
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, white space aside."""
    return exact_dedup(read_table(spark, folder, "documents"))
