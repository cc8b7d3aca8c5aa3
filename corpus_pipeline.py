"""Turn raw documents into packed training sequences.

Five stages run one after the other.  Each takes the documents that the one
before has kept, and its result is written as Parquet and read back, so that a
stage can be repeated on its own.  The last returns token pieces with their
places in the sequences.

The two stages that remove copies keep exactly one row of each group, also where rows repeat a doc_id
or have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import exact_dedup, near_dedup, packing, quality, toxicity
from ledgerframe.llm.common import read_table, stored
from ledgerframe.llm.tokens import WORD_BPE, tokenizer_json

# Names each row while copies are removed; doc_ids can be missing or repeated.
ROW = "own_row_id"


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    labels = read_table(spark, sf_dir, "labels")
    sample = quality.gumbel_top_k(quality.log_weights(docs, labels), lambda rows: quality.target_share(rows, labels))
    return sample.where("selected").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold; all where the labels tell nothing about it."""
    labels = read_table(spark, sf_dir, "labels")
    if not toxicity.can_learn(docs, labels):
        return docs
    scored = toxicity.toxicity_scores(docs, labels)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


def _named_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with an id for each row, stored so that the ids stay the same."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "named-rows")


def _first_of_each(rows: DataFrame, groups: DataFrame, *rank: Column) -> DataFrame:
    """The row of each group that comes first by ``rank``, then by doc_id; rows without a doc_id come last."""
    doc_id = F.col("doc_id").cast("long")
    order = rows.select(ROW, F.struct(*(r.alias(f"rank_{i}") for i, r in enumerate(rank)), doc_id.isNull().alias("no_id"), doc_id.alias("id"), ROW).alias("order"))
    first = order.join(groups, ROW).groupBy("group").agg(F.min("order").alias("order")).select(f"order.{ROW}")
    return rows.join(first, ROW, "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = _named_rows(spark, docs)
    groups = exact_dedup.exact_dedup(rows.select(F.col(ROW).alias("doc_id"), "text"))
    length = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0))
    return _first_of_each(rows, groups.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")), -length).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    rows = _named_rows(spark, docs)
    groups = near_dedup.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    return _first_of_each(rows, groups.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, packed into sequences."""
    return packing.pack_documents(docs, tokenizer_json(WORD_BPE))


STAGES = [
    ("quality", select_quality),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
