"""Helpers shared by the corpus operators: table reads, stored results, text words."""

from __future__ import annotations

import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.session import ensure_checkpoint_dir

WORD = re.compile(r"\w+")

# Entries a per-worker memo may hold: half of them recent ones, half those from before.
MEMO_ENTRIES = 250_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files, so work is not repeated and a lost
    executor costs only the tasks it was running.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_share(column: str, salt: int) -> Column:
    """A number in [0, 1) that depends only on the column's value and ``salt``."""
    return F.pmod(F.xxhash64(F.col(column), F.lit(salt)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def label_sample(labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """(doc_id, label) of at most about ``max_rows`` labelled rows, picked by a hash of doc_id.

    Labels other than 0 and 1 are left out, and repeated ids keep their largest label.  The bound
    on the rows is what makes the sample safe to broadcast.
    """
    rows = (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(column).cast("int").alias("label"))
    )
    share = min(1.0, max_rows / max(1, labels.count()))
    return rows.where(hash_share("doc_id", 17) < share) if share < 1 else rows


def with_column(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """``schema`` with ``name`` as its last column, replacing a column of that name."""
    kept = [f for f in schema.fields if f.name.lower() != name.lower()]
    return T.StructType([*kept, T.StructField(name, dtype)])


def put_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with ``values`` as its last column, replacing a column of that name."""
    kept = [i for i, n in enumerate(batch.schema.names) if n.lower() != name.lower()]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(i) for i in kept), values], names=[*(batch.schema.names[i] for i in kept), name]
    )


class Memo(dict):
    """Remembers ``make(key)`` for each key.

    Once half the limit is reached, the entries become the older half and those from before go, so that keys in steady use stay.
    """

    def __init__(self, make, limit: int = MEMO_ENTRIES):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if 2 * len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def word_number(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))
