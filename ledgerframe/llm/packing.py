"""Pack token sequences by best fit, in a tree of rounds.

Tasks of equal size first pack their pieces, longest first, each into the fullest sequence that still has room.
Nearly full sequences are done.  The others travel on as single items: tasks a round further up gather
those of many tasks below and pack them again.  Sequences that not even the shortest one left fits into are done too, so
rounds get smaller, and they end when no two are left that fit together.  A text is never
moved for packing, only its length and place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.llm.common import read_table, stored
from ledgerframe.llm.token_records import END_ID
from ledgerframe.llm.tokens import WORD_BPE, text_encoder, tokenizer_json

CAPACITY = 4096
# Sequences filled to this share are done; the rest are packed again.
NEARLY_FULL = 0.998
# Items that one task packs at a time.
TASK_ITEMS = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every row's token ids, ``end_id`` appended.

    Only documents longer than ``capacity`` are cut.  NULL and empty texts have the end id alone.
    """

    def cut(batches):
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            encoded = encoder.encode_all(t.as_py() for t in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the bin where it leaves the least room.

    Bins are kept by their free room; a bit mask of the occupied rooms gives the smallest that fits.
    """
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, bins, out = 0, 0, np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = mask >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                mask ^= 1 << free
        else:
            free, at, bins = capacity, bins, bins + 1
        out[item] = at
        free -= size
        if free:
            room[free].append(at)
            mask |= 1 << free
    return out


def _pack(used: np.ndarray, members: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Items joined to bins; the members of a bin follow each other, their offsets moved along."""
    bins = best_fit(used, capacity)
    order = np.argsort(bins, kind="stable")
    members = members.take(pa.array(order))
    counts = np.diff(members.offsets.to_numpy())
    sizes = used[order]
    first = np.flatnonzero(np.diff(bins[order], prepend=-1))
    before = np.cumsum(sizes) - sizes
    begin = before - np.repeat(before[first], np.diff(np.append(first, len(order))))
    flat = members.flatten()
    fields = {f.name: flat.field(f.name) for f in flat.type}
    fields["offset"] = pa.array(fields["offset"].to_numpy() + np.repeat(begin, counts), pa.int64())
    ends = np.append(0, np.cumsum(counts))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.add.reduceat(sizes, first), pa.int64()),
         pa.ListArray.from_arrays(pa.array(np.append(ends[first], ends[-1]), pa.int32()), pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))],
        names=["used", "members"],
    )


def _gathered(batches, size: int):
    """Tables of up to about ``size`` rows from the batches of a task."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= size:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def pack(pieces: DataFrame, capacity: int = CAPACITY, task_items: int = TASK_ITEMS) -> DataFrame:
    """``pieces`` with sequence_id and offset: where in which sequence of at most ``capacity`` each one lies.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; other columns are carried along, and
    columns named sequence_id or offset are replaced.  Repeated rows are packed each.
    Sequence ids are unique, without further meaning.  An empty table gives no rows.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("long"))
    member = T.StructType([*pieces.schema.fields, T.StructField("offset", T.LongType())])
    bins = T.StructType([T.StructField("used", T.LongType()), T.StructField("members", T.ArrayType(member))])

    def pack_pieces(batches):
        for table in _gathered(batches, 2 * task_items):
            used = table["length"].to_numpy()
            columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns]
            columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
            rows = pa.StructArray.from_arrays([*columns, pa.array(np.zeros(len(used), np.int64))], names=[*table.column_names, "offset"])
            yield _pack(used, pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1), pa.int32()), rows), capacity)

    def pack_bins(batches):
        for table in _gathered(batches, 2 * task_items):
            lists = table["members"].combine_chunks()
            yield _pack(table["used"].to_numpy(), lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists, capacity)

    def over_tasks(rows: DataFrame, items: int) -> DataFrame:
        return rows.repartition(max(1, -(-items // task_items)))

    full = F.col("used") >= int(capacity * NEARLY_FULL)
    pieces = stored(pieces, "pieces")
    packed = stored(over_tasks(pieces, pieces.count()).mapInArrow(pack_pieces, bins), "packed")
    done, left = packed.where(full), packed.where(~full)
    while True:
        shortest = left.agg(F.min("used")).first()[0]
        fits = F.col("used") + F.lit(shortest) <= capacity
        items = left.where(fits).count() if shortest else 0
        # The shortest alone has no partner.
        if items < 2:
            break
        done, left = done.unionByName(left.where(~fits)), left.where(fits)
        packed = stored(over_tasks(left, items).mapInArrow(pack_bins, bins), "packed")
        done, left = done.unionByName(packed.where(full)), packed.where(~full)
    return (
        done.unionByName(left)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .select("sequence_id", F.explode("members").alias("m"))
        .select("m.*", "sequence_id")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of ``docs``, each with its place in a sequence."""
    return pack(token_pieces(docs, tokenizer, capacity), capacity)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_json(WORD_BPE))
