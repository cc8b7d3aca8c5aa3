"""Token ids in length-delimited binary record files with a separate offset index.

A record is, all little-endian:

    8 bytes   length n of the payload
    4 bytes   masked CRC-32 of those 8 bytes
    n bytes   payload: the token ids, 2 bytes each if the vocabulary allows, else 4
    4 bytes   masked CRC-32 of the payload

The mask turns a checksum right by 15 bits and adds 0xA282EAD8, so that a
checksum stored beside data isn't mistaken for data.  The index is a Parquet
table with one row per record: its file, offset, length and token count.  It
lets readers take records in any order.

Tasks write files under names of their own and Spark commits the index, which
alone says what belongs to the set: files of failed or repeated task attempts
are never named in it.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.common import read_table, shared_path
from ledgerframe.llm.tokens import WORD_BPE, text_encoder, tokenizer_json

END_ID = 1
INDEX = "doc_id long, file string, offset long, length long, width int, before long, n_tokens long"
RECORD = "doc_id long, file string, before long, n_tokens long, ids binary"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join((head, struct.pack("<I", masked_crc(head)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; raises ValueError if it is damaged."""
    if len(record) < 16:
        raise ValueError("record is cut short")
    size, head_crc = struct.unpack_from("<QI", record)
    if head_crc != masked_crc(record[:8]) or len(record) != size + 16:
        raise ValueError("record has a damaged length")
    payload = record[12:-4]
    if struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise ValueError("record has a damaged payload")
    return payload


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as file:///..., hdfs://... or s3://..., or of a plain path."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text and write records to ``path`` in ascending doc_id order.

    ``tokenizer`` is the JSON text of a tokenizers definition.  NULL and empty
    texts give a record that holds the end id alone.  Rows that repeat a doc_id
    each get a record, one after the other in the order of their texts; a NULL doc_id comes first.
    """

    def write(batches):
        encoder = text_encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        target = sink = None
        name, offset, before = f"{uuid.uuid4().hex}.records", 0, 0
        try:
            for batch in batches:
                rows = []
                encoded = encoder.encode_all(t.as_py() for t in batch.column(1))
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                    ids = np.frombuffer(ids + end, "<u4")
                    record = frame(ids.astype(f"<u{width}").tobytes())
                    if sink is None:
                        target, folder = _open_folder(path)
                        target.create_dir(f"{folder}/data", recursive=True)
                        sink = target.open_output_stream(f"{folder}/data/{name}")
                    sink.write(record)
                    rows.append((doc_id, name, offset, len(record), width, before, len(ids)))
                    offset += len(record)
                    before += len(ids)
                if rows:
                    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                        names=["doc_id", "file", "offset", "length", "width", "before", "n_tokens"],
                    )
        finally:
            if sink is not None:
                sink.close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def read_token_records(index: DataFrame, path: str) -> DataFrame:
    """(doc_id, file, before, n_tokens, ids) for the rows of ``index``, in whatever order it has.

    ``ids`` holds little-endian unsigned 32-bit integers.  A damaged record fails the job.
    """

    def read(batches):
        source, folder, opened, name = None, None, None, None
        for batch in batches:
            rows = batch.to_pylist()
            ids = []
            for row in rows:
                if row["file"] != name:
                    if source is None:
                        source, folder = _open_folder(path)
                    if opened is not None:
                        opened.close()
                    name = row["file"]
                    opened = source.open_input_file(f"{folder}/data/{name}")
                payload = unframe(opened.read_at(row["length"], row["offset"]))
                ids.append(np.frombuffer(payload, f"<u{row['width']}").astype("<u4").tobytes())
                if len(ids) >= 2000:
                    yield _records(rows[:len(ids)], ids)
                    rows, ids = rows[len(ids):], []
            if ids:
                yield _records(rows, ids)
        if opened is not None:
            opened.close()

    return index.select("doc_id", "file", "offset", "length", "width", "before", "n_tokens").mapInArrow(read, RECORD)


def _records(rows: list[dict], ids: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r["doc_id"] for r in rows], pa.int64()), pa.array([r["file"] for r in rows], pa.string()),
         pa.array([r["before"] for r in rows], pa.int64()), pa.array([r["n_tokens"] for r in rows], pa.int64()),
         pa.array(ids, pa.binary())],
        names=["doc_id", "file", "before", "n_tokens", "ids"],
    )


def token_positions(records: DataFrame, index: DataFrame) -> DataFrame:
    """Adds ``start``: the number of token ids of all records before a record in file order.

    Only one row per file is ordered in a single task; positions within a file come from the index.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens"))
    earlier = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("file_start"))
    return records.join(files, "file").withColumn("start", F.col("file_start") + F.col("before")).drop("file_start")


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read them back and tell where each begins."""
    path = shared_path(spark, "token-records")
    write_token_records(read_table(spark, folder, "documents"), path, tokenizer_json(WORD_BPE))
    index = read_index(spark, path)
    records = read_token_records(index, path).select(
        "doc_id", "file", "before", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
    return token_positions(records, index).select("doc_id", "start", "n_tokens", "ids_crc32")
